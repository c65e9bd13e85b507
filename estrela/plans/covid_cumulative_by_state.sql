-- needs: covid_fact
SELECT id_estado, data, confirmados, mortes,
       CAST(sum(confirmados) OVER (PARTITION BY id_estado ORDER BY data) AS BIGINT) AS confirmados_acumulado,
       CAST(sum(mortes) OVER (PARTITION BY id_estado ORDER BY data) AS BIGINT) AS mortes_acumulado
FROM (SELECT id_estado, data, CAST(coalesce(sum(confirmados), 0) AS BIGINT) AS confirmados,
             CAST(coalesce(sum(mortes), 0) AS BIGINT) AS mortes FROM covid_fact GROUP BY id_estado, data)
