covid_kept AS (
  SELECT row_id, date, city_ibge_code, state, new_confirmed, new_deaths
  FROM covid_cases
  WHERE city IS NOT NULL AND NOT regexp_full_match(hex(city), '(20)*')
)
