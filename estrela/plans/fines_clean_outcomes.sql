-- needs: fines_parsed
SELECT outcome, reason, count(*) AS documents FROM (
  SELECT CASE WHEN _mes IS NULL OR _ano IS NULL THEN 'dropped'
              WHEN _qty IS NULL THEN 'quarantined' ELSE 'clean' END AS outcome,
         CASE WHEN _mes IS NULL THEN 'month is not a Portuguese month name'
              WHEN _ano IS NULL THEN 'year is not a whole number'
              WHEN _qty IS NULL THEN 'quantity is not a whole number' END AS reason
  FROM fines_parsed)
GROUP BY outcome, reason
