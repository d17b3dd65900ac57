-- Each clean claim version that was ever the newest after a load, and how long it was.
WITH quarantined AS (
WITH rules AS (
  SELECT * FROM column_rule WHERE rule_set = 'claim_intake'
),
cells AS (
  SELECT rid, claim_id, column_name AS col, v FROM (SELECT row_number() OVER () AS rid, claim_id AS claim_id, COLUMNS(* EXCLUDE (claim_id))::VARCHAR,
            claim_id::VARCHAR AS claim_id_text FROM claim) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (rid, claim_id))))
),
named AS (
  SELECT rid, claim_id, CASE WHEN col = 'claim_id_text' THEN 'claim_id' ELSE col END AS col, v FROM cells
),
boolean_columns AS (
  SELECT column_name AS col FROM information_schema.columns
  WHERE table_name = 'claim' AND data_type = 'BOOLEAN'
),
hits AS (
  SELECT c.rid, c.claim_id, r.rule_order, x.check_index, r.column_name || ':' || x.check_name AS label
  FROM named c JOIN rules r ON lower(c.col) = lower(r.column_name),
  LATERAL (
    SELECT 4 AS check_index, 'length' AS check_name
      WHERE r.length_check AND (c.v IS NULL OR length(trim(c.v, ' ')) <> r.data_length)
    UNION ALL SELECT 5, 'date' WHERE r.date_check AND (c.v IS NULL OR NOT (
        (regexp_full_match(trim(c.v, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         OR regexp_full_match(trim(c.v, ' '),
              '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
        AND substr(trim(c.v, ' '), 1, 4) <> '0000'
        AND try_cast(substr(trim(c.v, ' '), 1, 10) AS DATE) IS NOT NULL))
    UNION ALL SELECT 6, 'boolean' WHERE r.boolean_check AND c.v IS NULL
        AND lower(r.column_name) IN (SELECT lower(col) FROM boolean_columns)
    UNION ALL SELECT 7, 'range' WHERE r.range_check AND (c.v IS NULL OR length(trim(c.v, ' ')) < r.min_length
        OR length(trim(c.v, ' ')) > r.max_length)
  ) x
)
SELECT claim_id, list(label ORDER BY rule_order, check_index) AS failed_checks
FROM hits GROUP BY rid, claim_id
),
clean AS (
  SELECT DISTINCT claim_id, received_ts, load_date,
    nullif(translate(trim(claim_no, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS number
  FROM claim WHERE claim_id NOT IN (SELECT claim_id FROM quarantined)
),
states AS (
  SELECT d.load_date, c.number, CASE WHEN c.number IS NULL THEN c.claim_id END AS alone,
    max(struct_pack(ts := c.received_ts, id := c.claim_id)).id AS claim_id
  FROM (SELECT DISTINCT number, CASE WHEN number IS NULL THEN claim_id END AS alone, load_date FROM clean) d
  JOIN clean c ON c.load_date <= d.load_date AND c.number IS NOT DISTINCT FROM d.number AND (c.number IS NOT NULL OR c.claim_id = d.alone)
  GROUP BY ALL
),
periods AS (
  SELECT claim_id, number, alone, min(load_date) AS valid_from FROM states GROUP BY ALL
)
SELECT claim_id, number AS claim_no, valid_from, lead(valid_from) OVER (PARTITION BY number, alone ORDER BY valid_from) AS valid_to
FROM periods
