-- needs: covid_fact, geography, states, calendar
SELECT f.id, f.data, g.cidade, s.uf, s.estado, c.ano_mes, c.dia_semana, c.semana_iso, f.confirmados, f.mortes
FROM covid_fact f
LEFT JOIN geography g ON g.id_cidade = f.id_cidade
LEFT JOIN states s ON s.id_estado = f.id_estado
LEFT JOIN calendar c ON c.data = f.data
