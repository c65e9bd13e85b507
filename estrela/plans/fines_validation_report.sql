-- needs: fines_parsed
WITH siglas AS (SELECT DISTINCT microrregiao.mesorregiao.UF.sigla AS s FROM municipalities
                WHERE microrregiao.mesorregiao.UF.sigla IS NOT NULL),
p AS (SELECT *, _mes IS NOT NULL AND _ano IS NOT NULL AS dated FROM fines_parsed)
SELECT 'exact_repeat' AS issue, (SELECT count(*) FROM fine_documents) - (SELECT count(DISTINCT _id) FROM fine_documents) AS rows
UNION ALL SELECT 'bad_month', count(*) FILTER (WHERE _mes IS NULL) FROM p
UNION ALL SELECT 'bad_year', count(*) FILTER (WHERE _ano IS NULL) FROM p
UNION ALL SELECT 'bad_quantity', count(*) FILTER (WHERE dated AND _qty IS NULL) FROM p
UNION ALL SELECT 'unknown_state', count(*) FILTER (WHERE uf IS NULL OR uf NOT IN (SELECT s FROM siglas)) FROM p
UNION ALL SELECT 'null_offence', count(*) FILTER (WHERE descricao_infracao IS NULL) FROM p
UNION ALL SELECT 'null_scope', count(*) FILTER (WHERE escopo_autuacao IS NULL) FROM p
UNION ALL SELECT 'late_export', count(*) FILTER (WHERE dated AND exported_at >= make_date(CAST(_ano AS INTEGER), CAST(_mes AS INTEGER), 1) + INTERVAL 3 MONTH) FROM p
