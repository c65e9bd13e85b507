-- needs: fines_fact
SELECT id_estado, id_descricao_multa, total,
       rank() OVER (PARTITION BY id_estado ORDER BY total DESC) AS ranking,
       total / sum(total) OVER (PARTITION BY id_estado) AS share
FROM (SELECT id_estado, id_descricao_multa, CAST(sum(quantidade_multas_emitidas) AS BIGINT) AS total
      FROM fines_fact GROUP BY id_estado, id_descricao_multa)
