scope_dim AS (
  SELECT row_number() OVER (ORDER BY escopo_multa) AS id_escopo_multa, escopo_multa
  FROM (SELECT DISTINCT escopo_autuacao AS escopo_multa FROM fine_documents
        WHERE escopo_autuacao IS NOT NULL)
)
