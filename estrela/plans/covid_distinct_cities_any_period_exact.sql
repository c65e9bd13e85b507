WITH months AS (
  SELECT DISTINCT state, CAST(date_trunc('month', date) AS DATE) AS month, city_ibge_code
  FROM covid_cases WHERE state IS NOT NULL AND city_ibge_code IS NOT NULL
)
SELECT a.state, a.month AS first_month, b.month AS last_month, count(DISTINCT m.city_ibge_code) AS cities
FROM (SELECT DISTINCT state, month FROM months) a
JOIN (SELECT DISTINCT state, month FROM months) b ON a.state = b.state AND a.month <= b.month
JOIN months m ON m.state = a.state AND m.month BETWEEN a.month AND b.month
GROUP BY ALL
