-- needs: covid_fact, states
SELECT t.id_estado, s.uf, t.mortes, rank() OVER (ORDER BY t.mortes DESC) AS ranking
FROM (SELECT id_estado, CAST(coalesce(sum(mortes), 0) AS BIGINT) AS mortes FROM covid_fact GROUP BY id_estado) t
LEFT JOIN states s ON s.id_estado = t.id_estado
