-- needs: fines_fact_base
fines_fact_ext AS (
  SELECT b.id, CAST(b.ano AS VARCHAR) || CAST(b.mes AS VARCHAR) AS id_ano_mes, b.id_estado,
         b.id_descricao_multa, b.id_escopo_multa, b.quantidade_multas_emitidas,
         b.comparativa_periodo_anterior, r1.r AS ranking_estado, r2.r AS ranking_descricao_multa,
         r3.r AS ranking_escopo_multa, r4.r AS ranking_descricao_estado, b.ano, b.mes
  FROM fines_fact_base b
  LEFT JOIN (SELECT id_estado, rank() OVER (ORDER BY sum(quantidade_multas_emitidas) DESC) AS r
             FROM fines_fact_base GROUP BY id_estado) r1 ON b.id_estado = r1.id_estado
  LEFT JOIN (SELECT id_descricao_multa, rank() OVER (ORDER BY sum(quantidade_multas_emitidas) DESC) AS r
             FROM fines_fact_base GROUP BY id_descricao_multa) r2 ON b.id_descricao_multa = r2.id_descricao_multa
  LEFT JOIN (SELECT id_escopo_multa, rank() OVER (ORDER BY sum(quantidade_multas_emitidas) DESC) AS r
             FROM fines_fact_base GROUP BY id_escopo_multa) r3 ON b.id_escopo_multa = r3.id_escopo_multa
  LEFT JOIN (SELECT id_estado, rank() OVER (ORDER BY count(*) DESC) AS r
             FROM fines_fact_base GROUP BY id_estado) r4 ON b.id_estado = r4.id_estado
)
