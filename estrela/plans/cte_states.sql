-- needs: geography
states AS (
  SELECT id_estado, arg_max(uf, id_cidade) AS uf, arg_max(estado, id_cidade) AS estado
  FROM geography WHERE id_estado IS NOT NULL GROUP BY id_estado
)
