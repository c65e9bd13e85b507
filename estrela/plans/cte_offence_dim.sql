offence_dim AS (
  SELECT row_number() OVER (ORDER BY descricao_multa) AS id_descricao_multa, descricao_multa
  FROM (SELECT DISTINCT descricao_infracao AS descricao_multa FROM fine_documents
        WHERE descricao_infracao IS NOT NULL)
)
