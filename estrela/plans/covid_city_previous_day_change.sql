-- needs: covid_current
SELECT city_ibge_code, date, new_deaths,
       coalesce(new_deaths - lag(new_deaths) OVER (PARTITION BY city_ibge_code ORDER BY date), new_deaths) AS change
FROM covid_current
