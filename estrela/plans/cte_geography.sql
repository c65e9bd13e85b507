geography AS (
  SELECT DISTINCT id AS id_cidade, nome AS cidade,
         microrregiao.mesorregiao.UF.id AS id_estado,
         microrregiao.mesorregiao.UF.nome AS estado,
         microrregiao.mesorregiao.UF.sigla AS uf
  FROM municipalities
)
