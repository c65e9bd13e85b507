WITH ranked AS (
  SELECT city_ibge_code, date, state, new_deaths,
         row_number() OVER (PARTITION BY city_ibge_code, date ORDER BY loaded_at, row_id) AS up,
         row_number() OVER (PARTITION BY city_ibge_code, date ORDER BY loaded_at DESC, row_id DESC) AS down,
         count(*) OVER (PARTITION BY city_ibge_code, date) AS versions
  FROM covid_cases WHERE city_ibge_code IS NOT NULL),
f AS (SELECT city_ibge_code, date, new_deaths AS first_deaths FROM ranked WHERE up = 1 AND versions > 1),
c AS (SELECT city_ibge_code, date, state, new_deaths AS current_deaths FROM ranked WHERE down = 1 AND versions > 1)
SELECT c.state, count(*) AS keys_repeated,
       CAST(sum(CASE WHEN f.first_deaths IS NOT DISTINCT FROM c.current_deaths THEN 0 ELSE 1 END) AS BIGINT) AS keys_revised,
       CAST(coalesce(sum(f.first_deaths), 0) AS BIGINT) AS deaths_first,
       CAST(coalesce(sum(c.current_deaths), 0) AS BIGINT) AS deaths_current,
       CAST(coalesce(sum(c.current_deaths), 0) - coalesce(sum(f.first_deaths), 0) AS BIGINT) AS net_change
FROM f JOIN c USING (city_ibge_code, date)
GROUP BY c.state
