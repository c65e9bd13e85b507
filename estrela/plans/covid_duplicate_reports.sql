SELECT city_ibge_code, date, count(*) AS versions,
       count(DISTINCT (coalesce(CAST(new_confirmed AS VARCHAR), '~'), coalesce(CAST(new_deaths AS VARCHAR), '~'))) AS distinct_values,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       CASE WHEN count(DISTINCT (coalesce(CAST(new_confirmed AS VARCHAR), '~'), coalesce(CAST(new_deaths AS VARCHAR), '~'))) = 1
            THEN 'resend' ELSE 'revision' END AS kind
FROM covid_cases WHERE city_ibge_code IS NOT NULL
GROUP BY city_ibge_code, date HAVING count(*) > 1
