-- needs: geography
SELECT city_ibge_code, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       CAST(coalesce(sum(new_deaths), 0) AS BIGINT) AS deaths
FROM covid_cases
WHERE city_ibge_code IS NOT NULL AND city_ibge_code NOT IN (SELECT id_cidade FROM geography)
GROUP BY city_ibge_code
