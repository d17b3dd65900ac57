-- Per load and coded claim column: half the sum, over all shapes of the column, of the
-- difference between a shape's share of the load and its share of all earlier rows.
WITH cells AS (
  SELECT load_date, column_name, translate(v::VARCHAR, '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz',
                 '9999999999AAAAAAAAAAAAAAAAAAAAAAAAAAaaaaaaaaaaaaaaaaaaaaaaaaaa') AS shape
  FROM (SELECT load_date, claim_no, member_id, provider_code, admit_time, billed_amount, diagnosis_code, zip_code, service_date FROM claim)
       UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (load_date))))
),
counts AS (SELECT load_date, column_name, shape, count(*) AS n FROM cells GROUP BY ALL),
grid AS (
  SELECT l.load_date, s.column_name, s.shape,
         coalesce((SELECT sum(n) FROM counts c WHERE c.load_date = l.load_date AND c.column_name = s.column_name
                   AND c.shape IS NOT DISTINCT FROM s.shape), 0) AS n,
         coalesce((SELECT sum(n) FROM counts c WHERE c.load_date < l.load_date AND c.column_name = s.column_name
                   AND c.shape IS NOT DISTINCT FROM s.shape), 0) AS e
  FROM (SELECT DISTINCT load_date FROM claim) l, (SELECT DISTINCT column_name, shape FROM counts) s
),
totals AS (SELECT *, sum(n) OVER g AS load_rows, sum(e) OVER g AS earlier_rows FROM grid WINDOW g AS (PARTITION BY load_date, column_name))
SELECT load_date, column_name, load_rows::BIGINT AS rows,
       CASE WHEN earlier_rows > 0 THEN sum(abs(n * earlier_rows - e * load_rows)) / (2.0::DOUBLE * load_rows::DOUBLE * earlier_rows::DOUBLE) END AS distance,
       sum(CASE WHEN e = 0 THEN n ELSE 0 END)::BIGINT AS new_shape_rows
FROM totals GROUP BY load_date, column_name, load_rows, earlier_rows
