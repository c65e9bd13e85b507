covid_repair AS (
  SELECT row_id, date, city_ibge_code, coalesce(n, 0) AS candidates, CASE WHEN n = 1 THEN one END AS id_cidade,
         CASE WHEN n = 1 THEN 'found' WHEN n > 1 THEN 'ambiguous' ELSE 'unknown' END AS outcome
  FROM (SELECT *, lower(trim(nfc_normalize(coalesce(TRY(decode(city)), array_to_string(list_transform(
                 range(1, octet_length(city) + 1),
                 lambda i: chr(CAST('0x' || substr(hex(city), CAST(2 * i - 1 AS INT), 2) AS INT))), ''))))) AS name
        FROM covid_cases
        WHERE length(replace(hex(city), '20', '')) > 0
          AND (city_ibge_code IS NULL OR city_ibge_code NOT IN (SELECT id FROM municipalities))) c
  LEFT JOIN (SELECT lower(trim(nfc_normalize(nome))) AS name, upper(trim(microrregiao.mesorregiao.UF.sigla)) AS uf,
                    count(DISTINCT id) AS n, min(id) AS one
             FROM municipalities GROUP BY ALL) m
    ON m.name = c.name AND m.uf = upper(trim(c.state))
)
