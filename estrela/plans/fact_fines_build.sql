-- needs: fines_fact
SELECT * FROM fines_fact
