-- needs: fines_valid
WITH t AS (SELECT ano, mes, CAST(sum(quantidade) AS BIGINT) AS total FROM fines_valid GROUP BY ano, mes)
SELECT a.ano, a.mes, a.total, p.total AS previous_year_total, a.total - p.total AS change,
       CASE WHEN p.total <> 0 THEN (a.total - p.total) / p.total END AS change_ratio
FROM t a LEFT JOIN t p ON p.ano = a.ano - 1 AND p.mes = a.mes
