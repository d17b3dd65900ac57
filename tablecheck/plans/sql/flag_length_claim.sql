-- Trimmed admit_time length against 5 under each operator; null is false.
SELECT claim_id, admit_time,
  coalesce(n = 5, false) AS admit_time_LENGTH_eq,
  coalesce(n <> 5, false) AS admit_time_LENGTH_ne,
  coalesce(n > 5, false) AS admit_time_LENGTH_gt,
  coalesce(n < 5, false) AS admit_time_LENGTH_lt,
  coalesce(n >= 5, false) AS admit_time_LENGTH_ge,
  coalesce(n <= 5, false) AS admit_time_LENGTH_le
FROM (SELECT *, length(trim(admit_time, ' ')) AS n FROM claim)
