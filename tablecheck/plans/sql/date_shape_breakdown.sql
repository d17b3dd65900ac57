-- Date categories of claim.service_date and address.valid_from.
WITH v AS (
  SELECT 'claim' AS table_name, 'service_date' AS column_name, service_date AS raw FROM claim
  UNION ALL SELECT 'address', 'valid_from', valid_from FROM address
),
t AS (SELECT *, trim(raw, ' ') AS t FROM v),
ok AS (
  SELECT *, substr(t, 1, 4) <> '0000' AND try_cast(substr(t, 1, 10) AS DATE) IS NOT NULL AS day_ok FROM t
)
SELECT table_name, column_name,
  CASE WHEN raw IS NULL THEN 'null'
       WHEN t = '' THEN 'blank'
       WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND day_ok THEN 'date'
       WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND day_ok
         THEN 'datetime'
       ELSE 'invalid' END AS category,
  count(*) AS rows
FROM ok GROUP BY ALL
