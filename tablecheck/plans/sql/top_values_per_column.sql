-- Ten most frequent raw values of low-cardinality claim columns; ties by value, null first.
WITH counts AS (
  SELECT column_name, v AS value, count(*) AS rows
  FROM (SELECT claim_type, status, provider_code, approved, state_code, city FROM claim) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  GROUP BY ALL
)
SELECT column_name, rank::INTEGER AS rank, value, rows FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC NULLS FIRST) AS rank
  FROM counts)
WHERE rank <= 10
