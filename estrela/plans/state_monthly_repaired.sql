-- needs: geography, state_codes, fines_parsed, fines_fact_ext, covid_monthly, covid_repair
WITH reports AS (
  SELECT coalesce(r.id_cidade, c.city_ibge_code) AS city, c.date, c.new_confirmed, c.new_deaths
  FROM covid_cases c LEFT JOIN covid_repair r ON r.row_id = c.row_id
  WHERE coalesce(r.id_cidade, c.city_ibge_code) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coalesce(r.id_cidade, c.city_ibge_code), c.date
                             ORDER BY c.loaded_at DESC, c.row_id DESC) = 1
), totals AS (
  SELECT city, date, sum(coalesce(new_confirmed, 0)) OVER past AS confirmed, sum(coalesce(new_deaths, 0)) OVER past AS deaths
  FROM reports WINDOW past AS (PARTITION BY city ORDER BY date)
), lowest AS (
  SELECT city, date, min(confirmed) OVER rest AS confirmed, min(deaths) OVER rest AS deaths
  FROM totals WINDOW rest AS (PARTITION BY city ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), moved AS (
  SELECT city, date, confirmed - lag(confirmed, 1, 0) OVER days AS confirmed, deaths - lag(deaths, 1, 0) OVER days AS deaths
  FROM lowest WINDOW days AS (PARTITION BY city ORDER BY date)
), figures AS (
  SELECT year(date) AS ano, month(date) AS mes, id_estado, 0 AS f, confirmed AS c, deaths AS d, 0 AS pf, 0 AS pc, 0 AS pd
  FROM moved JOIN geography ON id_cidade = city WHERE id_estado IS NOT NULL
  UNION ALL
  SELECT _ano, coalesce(_mes, 3), id_estado, _qty, 0, 0, 0, 0, 0
  FROM fines_parsed p JOIN state_codes s ON upper(trim(s.uf)) = upper(regexp_replace(p.uf, '^\s+|\s+$', '', 'g'))
  WHERE _ano IS NOT NULL AND _qty IS NOT NULL
    AND (_mes IS NOT NULL OR upper(regexp_replace(mes, '^\s+|\s+$', '', 'g')) = 'MARCO')
  UNION ALL
  SELECT ano, mes, id_estado, 0, 0, 0, quantidade_multas_emitidas, 0, 0 FROM fines_fact_ext
  UNION ALL
  SELECT ano, mes, id_estado, 0, 0, 0, 0, confirmados, mortes FROM covid_monthly
)
SELECT CAST(ano AS BIGINT) AS ano, CAST(mes AS BIGINT) AS mes, id_estado,
       CAST(sum(f) AS BIGINT) AS fines, CAST(sum(c) AS BIGINT) AS confirmados, CAST(sum(d) AS BIGINT) AS mortes,
       CAST(sum(pf) AS BIGINT) AS fines_published, CAST(sum(pc) AS BIGINT) AS confirmados_published,
       CAST(sum(pd) AS BIGINT) AS mortes_published
FROM figures GROUP BY ALL
