SELECT state, band, count(*) AS rows, max(lag) AS max_lag_days FROM (
  SELECT state, CAST(CAST(loaded_at AS DATE) - date AS BIGINT) AS lag,
         CASE WHEN CAST(loaded_at AS DATE) - date <= 1 THEN '0-1'
              WHEN CAST(loaded_at AS DATE) - date <= 7 THEN '2-7'
              WHEN CAST(loaded_at AS DATE) - date <= 30 THEN '8-30'
              WHEN CAST(loaded_at AS DATE) - date <= 90 THEN '31-90' ELSE '91+' END AS band
  FROM covid_cases)
GROUP BY state, band
