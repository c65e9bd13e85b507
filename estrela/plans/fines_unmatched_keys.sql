-- needs: fines_valid, geography
SELECT key_type, value, count(*) AS documents, CAST(sum(quantidade) AS BIGINT) AS quantity FROM (
  SELECT 'uf' AS key_type, uf AS value, quantidade FROM fines_valid
  WHERE uf IS NULL OR uf NOT IN (SELECT uf FROM geography WHERE uf IS NOT NULL)
  UNION ALL
  SELECT 'offence', NULL, quantidade FROM fines_valid WHERE descricao_infracao IS NULL
  UNION ALL
  SELECT 'scope', NULL, quantidade FROM fines_valid WHERE escopo_autuacao IS NULL)
GROUP BY key_type, value
