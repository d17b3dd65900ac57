-- Raw values of Boolean-as-text columns, their counts and what they read as.
SELECT table_name, column_name, value, count(*) AS rows,
  CASE WHEN lower(trim(value)) IN ('t', 'true', 'y', 'yes', '1') THEN true
       WHEN lower(trim(value)) IN ('f', 'false', 'n', 'no', '0') THEN false END AS reads_as
FROM (SELECT 'claim' AS table_name, 'approved' AS column_name, approved AS value FROM claim
      UNION ALL SELECT 'address', 'active', active FROM address)
GROUP BY ALL
