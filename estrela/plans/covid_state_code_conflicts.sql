-- needs: geography
SELECT c.row_id, c.city_ibge_code, c.state AS reported_state, g.uf AS expected_state
FROM covid_cases c JOIN geography g ON g.id_cidade = c.city_ibge_code
WHERE g.uf IS NOT NULL AND (c.state IS NULL OR c.state <> g.uf)
