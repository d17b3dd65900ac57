-- Per column of the raw tables: the rule sets with a rule on it, and whether any does.
SELECT c.table_name, c.column_name,
       coalesce(list_sort(list(DISTINCT r.rule_set) FILTER (WHERE r.rule_set IS NOT NULL)), []) AS rule_sets,
       count(r.rule_set) > 0 AS checked
FROM information_schema.columns c
LEFT JOIN column_rule r ON r.target_table = c.table_name AND lower(r.column_name) = lower(c.column_name)
WHERE c.table_name IN ('claim', 'address', 'city_slot', 'attachment')
GROUP BY c.table_name, c.column_name
