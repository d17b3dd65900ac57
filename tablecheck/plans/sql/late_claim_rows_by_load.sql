-- Per load_date: rows, rows loaded more than 30 days after their UTC receipt day, and their share.
SELECT load_date, count(*) AS rows,
       count(*) FILTER (WHERE date_diff('day', CAST(received_ts AT TIME ZONE 'UTC' AS DATE), load_date) > 30)
         AS late_rows,
       count(*) FILTER (WHERE date_diff('day', CAST(received_ts AT TIME ZONE 'UTC' AS DATE), load_date) > 30)
         / count(*) AS late_share
FROM claim GROUP BY load_date
