-- Classes of billed_amount text with the range of the plain numbers.
SELECT value_class, count(*) AS rows, min(num) AS min_value, max(num) AS max_value
FROM (
  SELECT CASE WHEN billed_amount IS NULL THEN 'null'
              WHEN trim(billed_amount, ' ') = '' THEN 'blank'
              WHEN regexp_full_match(billed_amount, '-?[0-9]+(\.[0-9]+)?') THEN 'plain'
              ELSE 'other' END AS value_class,
         CASE WHEN regexp_full_match(billed_amount, '-?[0-9]+(\.[0-9]+)?')
              THEN try_cast(billed_amount AS DOUBLE) END AS num
  FROM claim)
GROUP BY value_class
