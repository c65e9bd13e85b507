-- needs: covid_fact
SELECT data, mortes, coalesce(mortes - lag(mortes) OVER (ORDER BY data), mortes) AS comparativa_periodo_anterior
FROM (SELECT data, CAST(coalesce(sum(mortes), 0) AS BIGINT) AS mortes FROM covid_fact GROUP BY data)
