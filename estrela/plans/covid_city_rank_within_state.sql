-- needs: covid_fact
SELECT id_estado, id_cidade, mortes, rank() OVER (PARTITION BY id_estado ORDER BY mortes DESC) AS ranking,
       CASE WHEN sum(mortes) OVER (PARTITION BY id_estado) <> 0 THEN mortes / sum(mortes) OVER (PARTITION BY id_estado) END AS share
FROM (SELECT id_estado, id_cidade, CAST(coalesce(sum(mortes), 0) AS BIGINT) AS mortes FROM covid_fact GROUP BY id_estado, id_cidade)
