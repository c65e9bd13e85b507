-- needs: fines_fact
SELECT id_ano_mes, id_estado, total, rank() OVER (PARTITION BY id_ano_mes ORDER BY total DESC) AS ranking
FROM (SELECT id_ano_mes, id_estado, CAST(sum(quantidade_multas_emitidas) AS BIGINT) AS total
      FROM fines_fact GROUP BY id_ano_mes, id_estado)
