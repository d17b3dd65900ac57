-- city values of city_slot in more than one row.
SELECT city, count(*) AS rows FROM city_slot GROUP BY city HAVING count(*) > 1
