-- needs: covid_current
SELECT city_ibge_code, prev + 1 AS gap_start, date - 1 AS gap_end, CAST(date - prev - 1 AS BIGINT) AS days
FROM (SELECT city_ibge_code, date, lag(date) OVER (PARTITION BY city_ibge_code ORDER BY date) AS prev FROM covid_current)
WHERE date - prev > 1
