-- needs: covid_monthly
SELECT * FROM covid_monthly
