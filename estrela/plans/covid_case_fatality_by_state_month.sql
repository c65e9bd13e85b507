-- needs: covid_monthly
SELECT ano, mes, id_estado, confirmados, mortes,
       CASE WHEN confirmados > 0 THEN mortes / confirmados END AS fatality
FROM covid_monthly
