SELECT state, year(date) AS ano, month(date) AS mes, count(DISTINCT city_ibge_code) AS cities_approx
FROM covid_cases WHERE city_ibge_code IS NOT NULL AND state IS NOT NULL GROUP BY ALL
