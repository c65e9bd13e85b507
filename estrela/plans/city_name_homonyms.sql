-- needs: geography
SELECT cidade, count(DISTINCT id_cidade) AS cities, count(DISTINCT id_estado) AS states,
       min(id_cidade) AS min_id, max(id_cidade) AS max_id
FROM geography GROUP BY cidade HAVING count(DISTINCT id_cidade) >= 2
