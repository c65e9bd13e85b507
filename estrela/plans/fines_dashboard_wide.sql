-- needs: fines_fact, offence_dim, scope_dim, states, calendar
SELECT f.id, f.id_ano_mes, m.ano_mes, s.uf, s.estado, o.descricao_multa, e.escopo_multa,
       f.quantidade_multas_emitidas, f.comparativa_periodo_anterior, f.ranking_estado
FROM fines_fact f
LEFT JOIN offence_dim o ON o.id_descricao_multa = f.id_descricao_multa
LEFT JOIN scope_dim e ON e.id_escopo_multa = f.id_escopo_multa
LEFT JOIN states s ON s.id_estado = f.id_estado
LEFT JOIN (SELECT DISTINCT id_ano_mes, ano_mes FROM calendar) m ON m.id_ano_mes = f.id_ano_mes
