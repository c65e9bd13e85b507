-- needs: fines_fact_ext, offence_dim
SELECT t.ano, t.mes, t.id_descricao_multa, o.descricao_multa, t.total,
       coalesce(t.total - lag(t.total) OVER (PARTITION BY t.id_descricao_multa ORDER BY t.ano, t.mes), t.total) AS change
FROM (SELECT ano, mes, id_descricao_multa, CAST(sum(quantidade_multas_emitidas) AS BIGINT) AS total
      FROM fines_fact_ext GROUP BY ano, mes, id_descricao_multa) t
LEFT JOIN offence_dim o ON o.id_descricao_multa = t.id_descricao_multa
