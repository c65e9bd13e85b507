fines_parsed AS (
  SELECT d.*,
    CASE upper(regexp_replace(mes, '^\s+|\s+$', '', 'g'))
      WHEN 'JANEIRO' THEN 1 WHEN 'FEVEREIRO' THEN 2 WHEN 'MARÇO' THEN 3 WHEN 'ABRIL' THEN 4
      WHEN 'MAIO' THEN 5 WHEN 'JUNHO' THEN 6 WHEN 'JULHO' THEN 7 WHEN 'AGOSTO' THEN 8
      WHEN 'SETEMBRO' THEN 9 WHEN 'OUTUBRO' THEN 10 WHEN 'NOVEMBRO' THEN 11 WHEN 'DEZEMBRO' THEN 12
    END::BIGINT AS _mes,
    CASE WHEN TRY_CAST(regexp_replace(ano, '^\s+|\s+$', '', 'g') AS DOUBLE)
              = floor(TRY_CAST(regexp_replace(ano, '^\s+|\s+$', '', 'g') AS DOUBLE))
         THEN TRY_CAST(TRY_CAST(regexp_replace(ano, '^\s+|\s+$', '', 'g') AS DOUBLE) AS BIGINT) END AS _ano,
    CASE WHEN regexp_full_match(regexp_replace(quantidade_autos, '^\s+|\s+$', '', 'g'), '[0-9]+(\.00?)?')
         THEN TRY_CAST(regexp_extract(regexp_replace(quantidade_autos, '^\s+|\s+$', '', 'g'), '^([0-9]+)', 1) AS BIGINT)
    END AS _qty
  FROM (SELECT DISTINCT * FROM fine_documents) d
)
