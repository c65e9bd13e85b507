-- needs: geography
SELECT * FROM geography
