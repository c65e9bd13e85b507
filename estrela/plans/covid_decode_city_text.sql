SELECT row_id,
       CASE WHEN city IS NULL THEN NULL WHEN utf8_ok THEN decode(city) END AS city_text,
       CASE WHEN city IS NULL THEN NULL ELSE utf8_ok END AS utf8_valid
FROM (SELECT row_id, city, TRY(decode(city)) IS NOT NULL AS utf8_ok FROM covid_cases)
