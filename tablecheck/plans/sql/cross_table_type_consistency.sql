-- Columns that several raw tables have, where the types or the sets of value shapes differ.
WITH cells AS (
  SELECT 'claim' AS table_name, 'claim_id' AS column_name, claim_id::VARCHAR AS v FROM claim
  UNION ALL SELECT 'claim' AS table_name, 'member_id' AS column_name, member_id::VARCHAR AS v FROM claim
  UNION ALL SELECT 'claim' AS table_name, 'city' AS column_name, city::VARCHAR AS v FROM claim
  UNION ALL SELECT 'claim' AS table_name, 'state_code' AS column_name, state_code::VARCHAR AS v FROM claim
  UNION ALL SELECT 'claim' AS table_name, 'zip_code' AS column_name, zip_code::VARCHAR AS v FROM claim
  UNION ALL SELECT 'address' AS table_name, 'member_id' AS column_name, member_id::VARCHAR AS v FROM address
  UNION ALL SELECT 'address' AS table_name, 'city' AS column_name, city::VARCHAR AS v FROM address
  UNION ALL SELECT 'address' AS table_name, 'state_code' AS column_name, state_code::VARCHAR AS v FROM address
  UNION ALL SELECT 'address' AS table_name, 'zip_code' AS column_name, zip_code::VARCHAR AS v FROM address
  UNION ALL SELECT 'city_slot' AS table_name, 'city' AS column_name, city::VARCHAR AS v FROM city_slot
  UNION ALL SELECT 'attachment' AS table_name, 'claim_id' AS column_name, claim_id::VARCHAR AS v FROM attachment
),
shapes AS (
  SELECT table_name, column_name, translate(v::VARCHAR, '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz',
                 '9999999999AAAAAAAAAAAAAAAAAAAAAAAAAAaaaaaaaaaaaaaaaaaaaaaaaaaa') AS shape, count(*) AS n
  FROM cells WHERE v IS NOT NULL GROUP BY ALL
),
stored AS (
  SELECT table_name, column_name, CASE
      WHEN data_type = 'VARCHAR' THEN 'string'
      WHEN data_type = 'BIGINT' THEN 'long'
      WHEN data_type = 'INTEGER' THEN 'integer'
      WHEN data_type = 'SMALLINT' THEN 'short'
      WHEN data_type = 'TINYINT' THEN 'byte'
      WHEN data_type = 'DOUBLE' THEN 'double'
      WHEN data_type = 'FLOAT' THEN 'float'
      WHEN data_type = 'BOOLEAN' THEN 'boolean'
      WHEN data_type = 'BLOB' THEN 'binary'
      WHEN data_type = 'DATE' THEN 'date'
      WHEN data_type = 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
      WHEN data_type LIKE 'DECIMAL(%' THEN lower(replace(data_type, ' ', ''))
      ELSE lower(data_type) END AS type_name
  FROM information_schema.columns WHERE (table_name, column_name) IN (SELECT DISTINCT table_name, column_name FROM cells)
),
compared AS (
  SELECT t.*, (SELECT count(DISTINCT type_name) > 1 FROM stored o WHERE o.column_name = t.column_name) AS types_differ,
    (SELECT count(*) FROM shapes s WHERE s.table_name = t.table_name AND s.column_name = t.column_name) AS shapes,
    (SELECT coalesce(list(s.n), []) FROM shapes s WHERE s.table_name = t.table_name AND s.column_name = t.column_name
     AND (SELECT count(*) FROM shapes o WHERE o.column_name = s.column_name AND o.shape = s.shape)
       < (SELECT count(*) FROM stored o WHERE o.column_name = s.column_name)) AS unshared
  FROM stored t
),
judged AS (SELECT *, max(len(unshared) > 0) OVER (PARTITION BY column_name) AS shapes_differ FROM compared)
SELECT column_name, table_name, type_name, types_differ, shapes_differ, shapes, len(unshared) AS unshared_shapes,
       coalesce(list_sum(unshared), 0)::BIGINT AS unshared_rows
FROM judged WHERE types_differ OR shapes_differ
