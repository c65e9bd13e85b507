-- needs: geography
state_codes AS (
  SELECT uf, arg_max(id_estado, id_cidade) AS id_estado
  FROM geography WHERE id_estado IS NOT NULL AND uf IS NOT NULL GROUP BY uf
)
