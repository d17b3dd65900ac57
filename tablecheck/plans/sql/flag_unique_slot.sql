-- Whole-column uniqueness of slot_id, slot_time and city repeated on every row.
WITH s AS (
  SELECT (SELECT count(*) FROM city_slot) AS n,
         (SELECT count(*) FROM (SELECT DISTINCT slot_id FROM city_slot)) AS d_id,
         (SELECT count(*) FROM (SELECT DISTINCT slot_time FROM city_slot)) AS d_time,
         (SELECT count(*) FROM (SELECT DISTINCT city FROM city_slot)) AS d_city
)
SELECT slot_id,
  CASE WHEN n = d_id THEN 'slot_id' END AS slot_id_UNIQUE,
  CASE WHEN n = d_time THEN 'slot_time' END AS slot_time_UNIQUE,
  CASE WHEN n = d_city THEN 'city' END AS city_UNIQUE
FROM city_slot, s
