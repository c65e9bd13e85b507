-- needs: fines_fact_base
SELECT ano, mes, id_estado, id_descricao_multa, id_escopo_multa,
       CAST(sum(quantidade_multas_emitidas) AS BIGINT) AS quantidade_multas_emitidas
FROM fines_fact_base
GROUP BY ROLLUP (ano, mes), CUBE (id_estado, id_descricao_multa, id_escopo_multa)
HAVING count(*) > 0
