-- needs: fines_fact, offence_dim, states
SELECT o.descricao_multa, s.uf, t.total, rank() OVER (PARTITION BY t.id_descricao_multa ORDER BY t.total DESC) AS ranking
FROM (SELECT id_descricao_multa, id_estado, CAST(sum(quantidade_multas_emitidas) AS BIGINT) AS total
      FROM fines_fact GROUP BY id_descricao_multa, id_estado) t
LEFT JOIN offence_dim o ON o.id_descricao_multa = t.id_descricao_multa
LEFT JOIN states s ON s.id_estado = t.id_estado
