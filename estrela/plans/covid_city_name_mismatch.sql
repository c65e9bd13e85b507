-- needs: geography
SELECT c.city_ibge_code, nfc_normalize(TRY(decode(c.city))) AS reported_name, g.cidade AS expected_name,
       count(*) AS rows
FROM covid_cases c JOIN geography g ON g.id_cidade = c.city_ibge_code
WHERE nfc_normalize(TRY(decode(c.city))) IS DISTINCT FROM nfc_normalize(g.cidade)
GROUP BY c.city_ibge_code, nfc_normalize(TRY(decode(c.city))), g.cidade
