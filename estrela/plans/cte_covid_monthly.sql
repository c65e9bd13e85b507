-- needs: covid_fact
covid_monthly AS (
  SELECT month(data) AS mes, year(data) AS ano,
         CAST(month(data) AS VARCHAR) || CAST(year(data) AS VARCHAR) AS ano_mes, id_estado,
         CAST(coalesce(sum(confirmados), 0) AS BIGINT) AS confirmados,
         CAST(coalesce(sum(mortes), 0) AS BIGINT) AS mortes
  FROM covid_fact GROUP BY month(data), year(data), id_estado
)
