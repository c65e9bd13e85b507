-- needs: fines_fact_ext, covid_monthly, states
WITH f AS (SELECT ano, mes, id_estado, CAST(sum(quantidade_multas_emitidas) AS BIGINT) AS fines FROM fines_fact_ext GROUP BY ALL)
SELECT k.ano, k.mes, k.id_estado, s.uf, CAST(k.ano AS VARCHAR) || CAST(k.mes AS VARCHAR) AS id_ano_mes,
       coalesce(f.fines, 0) AS fines, coalesce(c.confirmados, 0) AS confirmados, coalesce(c.mortes, 0) AS mortes
FROM (SELECT ano, mes, id_estado FROM f UNION SELECT ano, mes, id_estado FROM covid_monthly) k
LEFT JOIN f USING (ano, mes, id_estado)
LEFT JOIN covid_monthly c ON c.ano = k.ano AND c.mes = k.mes AND c.id_estado = k.id_estado
LEFT JOIN states s ON s.id_estado = k.id_estado
