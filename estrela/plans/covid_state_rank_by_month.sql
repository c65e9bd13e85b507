-- needs: covid_monthly
SELECT ano, mes, id_estado, mortes, ranking,
       lag(ranking) OVER (PARTITION BY id_estado ORDER BY ano, mes) AS previous_ranking
FROM (SELECT ano, mes, id_estado, mortes, rank() OVER (PARTITION BY ano, mes ORDER BY mortes DESC) AS ranking
      FROM covid_monthly)
