-- Per claim column: is any value null or U+0020-blank?
SELECT column_name, bool_or(v IS NULL OR trim(v, ' ') = '') AS has_violation
FROM (SELECT COLUMNS(*)::VARCHAR FROM claim) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
