-- column_rule problems: missing columns, unknown type names, inverted bounds, repeated rules.
WITH resolved AS (
  SELECT r.rule_id, r.rule_set, c.column_name AS found
  FROM column_rule r LEFT JOIN information_schema.columns c
    ON c.table_name = r.target_table AND lower(c.column_name) = lower(r.column_name)
),
repeats AS (
  SELECT rule_set, lower(column_name) AS name, count(*) AS n FROM column_rule GROUP BY ALL
)
SELECT rule_id, rule_set, 'missing_column' AS problem FROM resolved WHERE found IS NULL
UNION ALL
SELECT rule_id, rule_set, 'unknown_type' FROM column_rule
WHERE type_check AND NOT (
  coalesce(data_type IN ('string', 'byte', 'short', 'integer', 'long', 'float', 'double', 'boolean',
                         'binary', 'date', 'timestamp', 'timestamp_ntz'), false)
  OR coalesce(regexp_full_match(data_type, 'decimal\([0-9]+,[0-9]+\)'), false))
UNION ALL
SELECT rule_id, rule_set, 'inverted_range' FROM column_rule WHERE range_check AND min_length > max_length
UNION ALL
SELECT r.rule_id, r.rule_set, 'repeated_rule' FROM column_rule r
JOIN repeats p ON p.rule_set = r.rule_set AND p.name = lower(r.column_name) WHERE p.n > 1
