-- needs: covid_monthly
SELECT ano, mes, id_estado, mortes,
       coalesce(mortes - lag(mortes) OVER (PARTITION BY id_estado ORDER BY ano, mes), mortes) AS comparativa_periodo_anterior
FROM covid_monthly
