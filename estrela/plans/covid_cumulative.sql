-- needs: covid_fact
SELECT data, confirmados, mortes,
       CAST(sum(confirmados) OVER (ORDER BY data) AS BIGINT) AS confirmados_acumulado,
       CAST(sum(mortes) OVER (ORDER BY data) AS BIGINT) AS mortes_acumulado
FROM (SELECT data, CAST(coalesce(sum(confirmados), 0) AS BIGINT) AS confirmados,
             CAST(coalesce(sum(mortes), 0) AS BIGINT) AS mortes FROM covid_fact GROUP BY data)
