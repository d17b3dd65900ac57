-- Rows per claim text column and trimmed code-point length (null bucket included).
SELECT column_name, length(trim(v, ' '))::INTEGER AS value_length, count(*) AS rows
FROM (SELECT claim_no, member_id, provider_code, claim_type, status, service_date, admit_time, billed_amount, approved, diagnosis_code, state_code, zip_code, city, notes FROM claim) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
