-- needs: fines_valid, offence_dim, scope_dim, state_codes
fines_fact_base AS (
  SELECT row_number() OVER (ORDER BY mes, ano, id_estado, id_descricao_multa, id_escopo_multa) AS id,
         ano, mes, id_estado, id_descricao_multa, id_escopo_multa,
         CAST(q AS BIGINT) AS quantidade_multas_emitidas,
         CAST(coalesce(q - lag(q) OVER (PARTITION BY id_estado, id_descricao_multa, id_escopo_multa ORDER BY ano, mes), q) AS BIGINT)
           AS comparativa_periodo_anterior
  FROM (SELECT c.ano, c.mes, s.id_estado, o.id_descricao_multa, e.id_escopo_multa, sum(c.quantidade) AS q
        FROM fines_valid c
        JOIN offence_dim o ON c.descricao_infracao = o.descricao_multa
        JOIN scope_dim e ON c.escopo_autuacao = e.escopo_multa
        JOIN state_codes s ON c.uf = s.uf
        GROUP BY c.ano, c.mes, s.id_estado, o.id_descricao_multa, e.id_escopo_multa)
)
