-- needs: scope_dim
SELECT * FROM scope_dim
