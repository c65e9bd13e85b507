-- needs: fines_valid
SELECT ano, mes, total, CAST(sum(total) OVER (ORDER BY ano, mes) AS BIGINT) AS acumulado
FROM (SELECT ano, mes, CAST(sum(quantidade) AS BIGINT) AS total FROM fines_valid GROUP BY ano, mes)
