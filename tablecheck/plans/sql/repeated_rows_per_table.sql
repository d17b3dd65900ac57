-- Whole-row repeats per raw table.
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS surplus_rows FROM (
  SELECT 'claim' AS table_name, (SELECT count(*) FROM claim) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM claim)) AS distinct_rows
  UNION ALL SELECT 'address', (SELECT count(*) FROM address), (SELECT count(*) FROM (SELECT DISTINCT * FROM address))
  UNION ALL SELECT 'city_slot', (SELECT count(*) FROM city_slot),
                   (SELECT count(*) FROM (SELECT DISTINCT * FROM city_slot))
  UNION ALL SELECT 'attachment', (SELECT count(*) FROM attachment),
                   (SELECT count(*) FROM (SELECT DISTINCT * FROM attachment)))
