-- needs: fines_fact
SELECT id_estado, ano, mes, total,
       CAST(sum(total) OVER (PARTITION BY id_estado ORDER BY ano, mes) AS BIGINT) AS acumulado
FROM (SELECT id_estado, CAST(substr(id_ano_mes, 1, 4) AS BIGINT) AS ano, CAST(substr(id_ano_mes, 5) AS BIGINT) AS mes,
             CAST(sum(quantidade_multas_emitidas) AS BIGINT) AS total
      FROM fines_fact GROUP BY ALL)
