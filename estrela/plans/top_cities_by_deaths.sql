-- needs: covid_fact, geography
SELECT t.position, t.id_cidade, g.cidade, g.uf, t.mortes FROM (
  SELECT row_number() OVER (ORDER BY mortes DESC, id_cidade) AS position, id_cidade, mortes
  FROM (SELECT id_cidade, CAST(coalesce(sum(mortes), 0) AS BIGINT) AS mortes FROM covid_fact GROUP BY id_cidade)) t
LEFT JOIN geography g ON g.id_cidade = t.id_cidade
WHERE t.position <= 10
