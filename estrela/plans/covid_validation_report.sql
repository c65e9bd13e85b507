WITH siglas AS (SELECT DISTINCT microrregiao.mesorregiao.UF.sigla AS s FROM municipalities
                WHERE microrregiao.mesorregiao.UF.sigla IS NOT NULL),
ids AS (SELECT DISTINCT id FROM municipalities)
SELECT 'blank_city' AS issue, count(*) FILTER (WHERE city IS NULL OR regexp_full_match(hex(city), '(20)*')) AS rows FROM covid_cases
UNION ALL SELECT 'invalid_utf8', count(*) FILTER (WHERE city IS NOT NULL AND TRY(decode(city)) IS NULL) FROM covid_cases
UNION ALL SELECT 'null_city_code', count(*) FILTER (WHERE city_ibge_code IS NULL) FROM covid_cases
UNION ALL SELECT 'unknown_city_code', count(*) FILTER (WHERE city_ibge_code IS NOT NULL AND city_ibge_code NOT IN (SELECT id FROM ids)) FROM covid_cases
UNION ALL SELECT 'unknown_state', count(*) FILTER (WHERE state IS NULL OR state NOT IN (SELECT s FROM siglas)) FROM covid_cases
UNION ALL SELECT 'null_deaths', count(*) FILTER (WHERE new_deaths IS NULL) FROM covid_cases
UNION ALL SELECT 'negative_confirmed', count(*) FILTER (WHERE new_confirmed < 0) FROM covid_cases
UNION ALL SELECT 'negative_deaths', count(*) FILTER (WHERE new_deaths < 0) FROM covid_cases
UNION ALL SELECT 'repeated_report', count(*) FILTER (WHERE rn > 1) FROM (
  SELECT row_number() OVER (PARTITION BY city_ibge_code, date ORDER BY row_id) AS rn FROM covid_cases WHERE city_ibge_code IS NOT NULL)
UNION ALL SELECT 'late_row', count(*) FILTER (WHERE loaded_at >= CAST(date + 2 AS TIMESTAMP)) FROM covid_cases
