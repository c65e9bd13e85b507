-- needs: covid_current
SELECT state, date,
       sum(c) OVER (PARTITION BY state ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7.0 AS confirmed_7d_avg,
       sum(d) OVER (PARTITION BY state ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7.0 AS deaths_7d_avg
FROM (SELECT state, date, coalesce(sum(new_confirmed), 0) AS c, coalesce(sum(new_deaths), 0) AS d
      FROM covid_current WHERE state IS NOT NULL GROUP BY state, date)
