-- needs: offence_dim
SELECT * FROM offence_dim
