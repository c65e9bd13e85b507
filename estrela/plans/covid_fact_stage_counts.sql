-- needs: covid_kept, covid_fact, state_codes
SELECT 'read' AS stage, count(*) AS rows FROM covid_cases
UNION ALL SELECT 'kept', count(*) FROM covid_kept
UNION ALL SELECT 'no_city_id', count(*) FROM covid_kept WHERE city_ibge_code IS NULL
UNION ALL SELECT 'no_state_id', count(*) FROM covid_kept WHERE state IS NULL OR state NOT IN (SELECT uf FROM state_codes)
UNION ALL SELECT 'written', count(*) FROM covid_fact
UNION ALL SELECT 'deaths_written', CAST(coalesce(sum(mortes), 0) AS BIGINT) FROM covid_fact
