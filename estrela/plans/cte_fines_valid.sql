-- needs: fines_parsed
fines_valid AS (
  SELECT _id, _mes AS mes, _ano AS ano, uf, descricao_infracao, escopo_autuacao, _qty AS quantidade,
         posto, rodovia, exported_at
  FROM fines_parsed
  WHERE _mes IS NOT NULL AND _ano IS NOT NULL AND _qty IS NOT NULL
)
