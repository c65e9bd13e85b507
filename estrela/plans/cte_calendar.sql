calendar AS (
  SELECT d AS data,
         (d - DATE '2020-01-01') + 1 AS id_tempo,
         year(d) AS ano, month(d) AS mes,
         ['janeiro','fevereiro','março','abril','maio','junho','julho','agosto','setembro','outubro','novembro','dezembro'][month(d)] AS nome_mes,
         CAST((month(d) - 1) // 3 + 1 AS VARCHAR) || 'º trimestre' AS trimestre,
         ['janeiro','fevereiro','março','abril','maio','junho','julho','agosto','setembro','outubro','novembro','dezembro'][month(d)] || ' de ' || strftime(d, '%Y') AS ano_mes,
         weekofyear(d) AS semana_ano,
         strftime(d, '%d') || ' de ' || ['janeiro','fevereiro','março','abril','maio','junho','julho','agosto','setembro','outubro','novembro','dezembro'][month(d)] || ' de ' || strftime(d, '%Y')
           || ' a ' || strftime(d, '%d') || ' de ' || ['janeiro','fevereiro','março','abril','maio','junho','julho','agosto','setembro','outubro','novembro','dezembro'][month(d)] || ' de ' || strftime(d, '%Y')
           || ' (semana ' || CAST(weekofyear(d) AS VARCHAR) || ')' AS ano_semana_iso,
         'Semana ' || CAST(weekofyear(d) AS VARCHAR) AS semana_iso,
         strftime(d, '%d') || ' de ' || ['janeiro','fevereiro','março','abril','maio','junho','julho','agosto','setembro','outubro','novembro','dezembro'][month(d)] AS mes_dia,
         ['segunda-feira','terça-feira','quarta-feira','quinta-feira','sexta-feira','sábado','domingo'][isodow(d)] AS dia_semana,
         day(d) AS dia_do_mes,
         CAST(year(d) AS VARCHAR) || CAST(month(d) AS VARCHAR) AS id_ano_mes
  FROM (SELECT CAST(g AS DATE) AS d FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2022-12-31', INTERVAL 1 DAY) t(g))
)
