SELECT state, date,
       CAST(coalesce(sum(new_confirmed) FILTER (WHERE on_time), 0) AS BIGINT) AS confirmados,
       CAST(coalesce(sum(new_deaths) FILTER (WHERE on_time), 0) AS BIGINT) AS mortes,
       count(*) FILTER (WHERE on_time) AS reports,
       count(*) FILTER (WHERE NOT on_time) AS late_rows_dropped
FROM (SELECT *, loaded_at < CAST(date + 31 AS TIMESTAMP) AS on_time FROM covid_cases
      WHERE city IS NOT NULL AND NOT regexp_full_match(hex(city), '(20)*') AND state IS NOT NULL)
GROUP BY state, date
HAVING count(*) FILTER (WHERE on_time) > 0
