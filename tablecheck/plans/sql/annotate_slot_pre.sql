-- city_slot rows with the slot_pre flags: slot_time LENGTH < 6, capacity RANGE from 1,
-- city UNIQUE (whole column), weekday LENGTH = 3.
SELECT s.*,
  coalesce(length(trim(slot_time, ' ')) < 6, false) AS slot_time_LENGTH,
  coalesce(regexp_full_match(capacity, '-?[0-9]+(\.[0-9]+)?') AND try_cast(capacity AS DOUBLE) >= 1, false)
    AS capacity_RANGE,
  CASE WHEN (SELECT count(*) FROM city_slot) = (SELECT count(*) FROM (SELECT DISTINCT city FROM city_slot))
       THEN 'city' END AS city_UNIQUE,
  coalesce(length(trim(weekday, ' ')) = 3, false) AS weekday_LENGTH
FROM city_slot s
