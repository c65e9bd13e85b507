SELECT upper(regexp_replace(descricao_infracao, '^\s+|\s+$', '', 'g')) AS canonical,
       count(DISTINCT descricao_infracao) AS variants, count(DISTINCT _id) AS documents
FROM fine_documents WHERE descricao_infracao IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT descricao_infracao) >= 2
