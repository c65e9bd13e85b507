-- needs: covid_fact
SELECT id_estado, peak_date, peak_deaths, total_deaths FROM (
  SELECT id_estado, data AS peak_date, mortes AS peak_deaths,
         CAST(sum(mortes) OVER (PARTITION BY id_estado) AS BIGINT) AS total_deaths,
         row_number() OVER (PARTITION BY id_estado ORDER BY mortes DESC, data) AS rn
  FROM (SELECT id_estado, data, CAST(coalesce(sum(mortes), 0) AS BIGINT) AS mortes FROM covid_fact GROUP BY id_estado, data))
WHERE rn = 1
