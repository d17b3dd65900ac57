-- Uniqueness and length-range findings for customer.c_name (18-18) and c_mktsegment (8-9).
WITH stats AS (
  SELECT
    (SELECT count(*) FROM customer) AS n,
    (SELECT count(*) FROM (SELECT DISTINCT c_name FROM customer)) AS d_name,
    (SELECT count(*) FROM (SELECT DISTINCT c_mktsegment FROM customer)) AS d_seg,
    (SELECT count(*) FILTER (WHERE c_name IS NULL OR length(trim(c_name, ' ')) NOT BETWEEN 18 AND 18)
       FROM customer) AS r_name,
    (SELECT count(*) FILTER (WHERE c_mktsegment IS NULL OR length(trim(c_mktsegment, ' ')) NOT BETWEEN 8 AND 9)
       FROM customer) AS r_seg
),
checks AS (
  SELECT 0 AS rule_index, 'c_name' AS column_name, 3 AS check_index, 'unique' AS check_name,
         n - d_name AS matched_rows, 'Column contains duplicate values' AS reason FROM stats
  UNION ALL SELECT 0, 'c_name', 7, 'range', r_name, 'Length out of range: expected between 18 and 18' FROM stats
  UNION ALL SELECT 1, 'c_mktsegment', 3, 'unique', n - d_seg, 'Column contains duplicate values' FROM stats
  UNION ALL SELECT 1, 'c_mktsegment', 7, 'range', r_seg, 'Length out of range: expected between 8 and 9' FROM stats
)
SELECT * FROM checks WHERE matched_rows > 0
