-- needs: covid_current
SELECT city_ibge_code, min(date) AS first_report,
       min(date) FILTER (WHERE new_confirmed > 0) AS first_case,
       min(date) FILTER (WHERE new_deaths > 0) AS first_death,
       CAST(min(date) FILTER (WHERE new_deaths > 0) - min(date) FILTER (WHERE new_confirmed > 0) AS BIGINT) AS days_case_to_death
FROM covid_current GROUP BY city_ibge_code
