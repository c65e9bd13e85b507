-- needs: covid_current
SELECT * FROM covid_current
