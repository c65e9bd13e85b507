-- needs: fines_fact
SELECT id_descricao_multa, id_estado, total, offence_total FROM (
  SELECT id_descricao_multa, id_estado, total,
         CAST(sum(total) OVER (PARTITION BY id_descricao_multa) AS BIGINT) AS offence_total,
         row_number() OVER (PARTITION BY id_descricao_multa ORDER BY total DESC, id_estado) AS rn
  FROM (SELECT id_descricao_multa, id_estado, CAST(sum(quantidade_multas_emitidas) AS BIGINT) AS total
        FROM fines_fact GROUP BY id_descricao_multa, id_estado))
WHERE rn = 1
