-- needs: geography
SELECT as_of, ano, mes, id_estado, confirmados, mortes,
       CAST(mortes - coalesce(lag(mortes) OVER (PARTITION BY ano, mes, id_estado ORDER BY as_of), 0) AS BIGINT) AS mortes_change
FROM (SELECT as_of, year(date) AS ano, month(date) AS mes, id_estado,
             CAST(sum(coalesce(new_confirmed, 0)) AS BIGINT) AS confirmados,
             CAST(sum(coalesce(new_deaths, 0)) AS BIGINT) AS mortes
      FROM (SELECT m.as_of, c.*, row_number() OVER (PARTITION BY m.as_of, city_ibge_code, date
                                                    ORDER BY loaded_at DESC, row_id DESC) AS rn
            FROM (SELECT last_day(CAST(g AS DATE)) AS as_of
                  FROM (SELECT min(date_trunc('month', loaded_at)) AS a, max(loaded_at) AS b FROM covid_cases),
                       generate_series(a, b, INTERVAL 1 MONTH) t(g)) m
            JOIN covid_cases c ON c.loaded_at < m.as_of + INTERVAL 1 DAY
            WHERE city_ibge_code IS NOT NULL)
      JOIN (SELECT DISTINCT id_cidade, id_estado FROM geography WHERE id_estado IS NOT NULL)
        ON city_ibge_code = id_cidade
      WHERE rn = 1
      GROUP BY ALL)
