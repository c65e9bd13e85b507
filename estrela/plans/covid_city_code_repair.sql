-- needs: covid_repair
SELECT * FROM covid_repair
