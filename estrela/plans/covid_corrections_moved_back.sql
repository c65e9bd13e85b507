-- needs: covid_current
WITH totals AS (
  SELECT *, sum(coalesce(new_confirmed, 0)) OVER past AS confirmed, sum(coalesce(new_deaths, 0)) OVER past AS deaths
  FROM covid_current WINDOW past AS (PARTITION BY city_ibge_code ORDER BY date)
), lowest AS (
  SELECT *, min(confirmed) OVER rest AS least_confirmed, min(deaths) OVER rest AS least_deaths
  FROM totals WINDOW rest AS (PARTITION BY city_ibge_code ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT city_ibge_code, date, new_confirmed, new_deaths,
       CAST(least_confirmed - lag(least_confirmed, 1, 0) OVER days AS BIGINT) AS adjusted_confirmed,
       CAST(least_deaths - lag(least_deaths, 1, 0) OVER days AS BIGINT) AS adjusted_deaths
FROM lowest WINDOW days AS (PARTITION BY city_ibge_code ORDER BY date)
