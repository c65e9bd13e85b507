covid_current AS (
  SELECT city_ibge_code, date, row_id, state, new_confirmed, new_deaths, loaded_at, versions
  FROM (SELECT *, row_number() OVER (PARTITION BY city_ibge_code, date ORDER BY loaded_at DESC, row_id DESC) AS rn,
               count(*) OVER (PARTITION BY city_ibge_code, date) AS versions
        FROM covid_cases WHERE city_ibge_code IS NOT NULL)
  WHERE rn = 1
)
