SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY valid_from, label) AS id,
       label, valid_from, last_exported_at
FROM (SELECT dimension, label, CAST(date_trunc('month', min(exported_at)) AS DATE) AS valid_from,
             max(exported_at) AS last_exported_at
      FROM (SELECT 'dim_descricao_multas' AS dimension, descricao_infracao AS label, exported_at FROM fine_documents
            UNION ALL
            SELECT 'dim_escopo_multas', escopo_autuacao, exported_at FROM fine_documents)
      WHERE label IS NOT NULL
      GROUP BY dimension, label)
