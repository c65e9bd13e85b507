-- needs: fines_valid
SELECT ano, mes, uf, CAST(sum(quantidade) AS BIGINT) AS total, count(*) AS documents
FROM fines_valid GROUP BY ano, mes, uf
