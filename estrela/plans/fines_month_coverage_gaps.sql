-- needs: fines_valid, geography
SELECT s.uf, m.ano, m.mes
FROM (SELECT DISTINCT uf FROM geography WHERE uf IS NOT NULL) s,
     (SELECT y AS ano, mo AS mes FROM range(2020, 2023) a(y), range(1, 13) b(mo)) m
WHERE NOT EXISTS (SELECT 1 FROM fines_valid c WHERE c.uf = s.uf AND c.ano = m.ano AND c.mes = m.mes)
