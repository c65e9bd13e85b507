-- needs: fines_fact_ext
fines_fact AS (
  SELECT id, id_ano_mes, id_estado, id_descricao_multa, id_escopo_multa, quantidade_multas_emitidas,
         comparativa_periodo_anterior, ranking_estado, ranking_descricao_multa, ranking_escopo_multa,
         ranking_descricao_estado
  FROM fines_fact_ext
)
