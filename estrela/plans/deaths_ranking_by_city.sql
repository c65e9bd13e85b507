-- needs: covid_fact, geography
SELECT t.id_cidade, g.cidade, g.uf, t.mortes, rank() OVER (ORDER BY t.mortes DESC) AS ranking
FROM (SELECT id_cidade, CAST(coalesce(sum(mortes), 0) AS BIGINT) AS mortes FROM covid_fact GROUP BY id_cidade) t
LEFT JOIN geography g ON g.id_cidade = t.id_cidade
