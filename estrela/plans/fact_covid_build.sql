-- needs: covid_fact
SELECT * FROM covid_fact
