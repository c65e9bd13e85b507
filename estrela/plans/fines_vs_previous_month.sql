-- needs: fines_valid
SELECT ano, mes, total, coalesce(total - lag(total) OVER (ORDER BY ano, mes), total) AS comparativa_periodo_anterior
FROM (SELECT ano, mes, CAST(sum(quantidade) AS BIGINT) AS total FROM fines_valid GROUP BY ano, mes)
