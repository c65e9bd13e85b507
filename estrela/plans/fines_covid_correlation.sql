-- needs: fines_fact_ext, covid_monthly
WITH f AS (SELECT ano, mes, id_estado, sum(quantidade_multas_emitidas)::DOUBLE AS fines FROM fines_fact_ext GROUP BY ALL),
p AS (SELECT f.id_estado, f.fines, c.mortes::DOUBLE AS mortes FROM f JOIN covid_monthly c USING (ano, mes, id_estado))
SELECT id_estado, count(*) AS months,
       CASE WHEN count(*) >= 2 AND stddev_samp(fines) > 0 AND stddev_samp(mortes) > 0
            THEN covar_samp(fines, mortes) / (stddev_samp(fines) * stddev_samp(mortes)) END AS correlation
FROM p GROUP BY id_estado
