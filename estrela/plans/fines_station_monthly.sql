-- needs: fines_valid
SELECT posto, ano, mes, total, documents,
       coalesce(total - lag(total) OVER (PARTITION BY posto ORDER BY ano, mes), total) AS change
FROM (SELECT posto, ano, mes, CAST(sum(quantidade) AS BIGINT) AS total, count(*) AS documents
      FROM fines_valid WHERE posto IS NOT NULL GROUP BY posto, ano, mes)
