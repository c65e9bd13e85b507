-- needs: covid_kept, state_codes
covid_fact AS (
  SELECT n.id, n.date AS data, n.city_ibge_code AS id_cidade, s.id_estado, n.new_confirmed AS confirmados,
         n.new_deaths AS mortes, n.comparativa_periodo_anterior, cr.ranking_cidade, sr.ranking_estado
  FROM (SELECT *, row_number() OVER (ORDER BY date, row_id) AS id,
               coalesce(new_deaths - lag(new_deaths) OVER (ORDER BY date, row_id), new_deaths) AS comparativa_periodo_anterior
        FROM covid_kept) n
  JOIN state_codes s ON n.state = s.uf
  JOIN (SELECT city_ibge_code, rank() OVER (ORDER BY coalesce(sum(new_deaths), 0) DESC) AS ranking_cidade
        FROM covid_kept WHERE city_ibge_code IS NOT NULL GROUP BY city_ibge_code) cr
    ON n.city_ibge_code = cr.city_ibge_code
  JOIN (SELECT s2.id_estado, rank() OVER (ORDER BY coalesce(sum(k.new_deaths), 0) DESC) AS ranking_estado
        FROM covid_kept k JOIN state_codes s2 ON k.state = s2.uf GROUP BY s2.id_estado) sr
    ON s.id_estado = sr.id_estado
)
