-- needs: fines_valid
SELECT ano, mes, escopo_autuacao, total,
       CASE WHEN sum(total) OVER (PARTITION BY ano, mes) <> 0 THEN total / sum(total) OVER (PARTITION BY ano, mes) END AS share
FROM (SELECT ano, mes, escopo_autuacao, CAST(sum(quantidade) AS BIGINT) AS total
      FROM fines_valid WHERE escopo_autuacao IS NOT NULL GROUP BY ano, mes, escopo_autuacao)
