-- needs: covid_current
SELECT state, isoyear(date) AS iso_year, weekofyear(date) AS iso_week, 'Semana ' || CAST(weekofyear(date) AS VARCHAR) AS semana_iso,
       CAST(coalesce(sum(new_confirmed), 0) AS BIGINT) AS confirmados, CAST(coalesce(sum(new_deaths), 0) AS BIGINT) AS mortes,
       count(DISTINCT date) AS days
FROM covid_current WHERE state IS NOT NULL GROUP BY state, isoyear(date), weekofyear(date)
