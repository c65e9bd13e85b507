-- needs: covid_current, geography, states
WITH pop AS (SELECT city_ibge_code, estimated_population AS p FROM (
               SELECT *, row_number() OVER (PARTITION BY city_ibge_code ORDER BY loaded_at DESC, row_id DESC) AS rn
               FROM covid_cases WHERE city_ibge_code IS NOT NULL AND estimated_population IS NOT NULL) WHERE rn = 1),
d AS (SELECT city_ibge_code, coalesce(sum(new_deaths), 0) AS deaths FROM covid_current GROUP BY city_ibge_code),
per AS (SELECT g.id_estado, CAST(sum(d.deaths) AS BIGINT) AS deaths, CAST(coalesce(sum(pop.p), 0) AS BIGINT) AS population
        FROM d JOIN geography g ON g.id_cidade = d.city_ibge_code AND g.id_estado IS NOT NULL
        LEFT JOIN pop ON pop.city_ibge_code = d.city_ibge_code GROUP BY g.id_estado)
SELECT per.id_estado, s.uf, per.deaths, per.population,
       CASE WHEN per.population <> 0 THEN per.deaths * 100000.0 / per.population END AS deaths_per_100k
FROM per LEFT JOIN states s ON s.id_estado = per.id_estado
