-- constraint_spec problems that annotation would otherwise ignore silently.
WITH resolved AS (
  SELECT k.constraint_id, k.rule_set, c.column_name AS found
  FROM constraint_spec k LEFT JOIN information_schema.columns c
    ON c.table_name = k.target_table AND lower(c.column_name) = lower(k.column_name)
),
bounds AS (
  SELECT *, (min_value IS NOT NULL AND try_cast(min_value AS DOUBLE) IS NULL)
            OR (max_value IS NOT NULL AND try_cast(max_value AS DOUBLE) IS NULL) AS bad
  FROM constraint_spec WHERE validation_type = 'RANGE'
),
flags AS (
  SELECT rule_set, column_name || '_' || validation_type AS flag, count(*) AS n
  FROM constraint_spec WHERE enabled GROUP BY ALL
)
SELECT constraint_id, rule_set, 'unknown_kind' AS problem FROM constraint_spec
WHERE validation_type NOT IN ('DATATYPE', 'NOTNULL', 'BOOLEAN', 'UNIQUE', 'LENGTH', 'RANGE')
UNION ALL
SELECT constraint_id, rule_set, 'bad_operator' FROM constraint_spec
WHERE validation_type = 'LENGTH' AND NOT coalesce(operator IN ('=', '!=', '>', '<', '>=', '<='), false)
UNION ALL
SELECT constraint_id, rule_set, 'bad_value' FROM constraint_spec
WHERE validation_type = 'LENGTH' AND NOT coalesce(regexp_full_match(value, '[+-]?[0-9]+'), false)
UNION ALL
SELECT constraint_id, rule_set, 'bad_bound' FROM bounds WHERE bad
UNION ALL
SELECT constraint_id, rule_set, 'empty_range' FROM bounds
WHERE NOT bad AND try_cast(min_value AS DOUBLE) > try_cast(max_value AS DOUBLE)
UNION ALL
SELECT constraint_id, rule_set, 'missing_column' FROM resolved WHERE found IS NULL
UNION ALL
SELECT k.constraint_id, k.rule_set, 'name_clash' FROM constraint_spec k
JOIN flags f ON f.rule_set = k.rule_set AND f.flag = k.column_name || '_' || k.validation_type
WHERE k.enabled AND f.n > 1
