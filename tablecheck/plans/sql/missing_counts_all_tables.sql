-- Rows, nulls and U+0020-blank values of every non-binary column of the raw tables.
WITH cells AS (
  SELECT 'claim' AS table_name, column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM claim) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'address', column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM address) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'city_slot', column_name, v FROM (SELECT COLUMNS(*)::VARCHAR FROM city_slot) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'attachment', column_name, v FROM (SELECT COLUMNS(* EXCLUDE (file_blob))::VARCHAR FROM attachment) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS rows,
       count(*) FILTER (WHERE v IS NULL) AS nulls,
       count(*) FILTER (WHERE v IS NOT NULL AND trim(v, ' ') = '') AS blanks
FROM cells GROUP BY ALL
