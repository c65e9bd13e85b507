-- needs: covid_kept
SELECT row_id, date, city_ibge_code, state, new_confirmed, new_deaths FROM covid_kept
