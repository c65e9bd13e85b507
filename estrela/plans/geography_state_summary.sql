WITH m AS (SELECT DISTINCT * FROM municipalities)
SELECT microrregiao.mesorregiao.UF.id AS id_estado, arg_max(microrregiao.mesorregiao.UF.sigla, id) AS sigla,
       arg_max(microrregiao.mesorregiao.UF.nome, id) AS nome, count(DISTINCT id) AS cities,
       count(DISTINCT microrregiao.id) AS microregions, count(DISTINCT microrregiao.mesorregiao.id) AS mesoregions
FROM m GROUP BY 1
