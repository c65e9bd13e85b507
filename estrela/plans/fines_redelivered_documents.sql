SELECT mes, ano, uf, descricao_infracao, escopo_autuacao, quantidade_autos, posto, rodovia,
       count(DISTINCT _id) AS documents, min(_id) AS first_id,
       min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM fine_documents
GROUP BY mes, ano, uf, descricao_infracao, escopo_autuacao, quantidade_autos, posto, rodovia
HAVING count(DISTINCT _id) >= 2
