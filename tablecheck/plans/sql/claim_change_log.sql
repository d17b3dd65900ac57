-- What each version of a claim changed against the version before it.
WITH versions AS (
  SELECT DISTINCT ON (claim_id) *,
    nullif(translate(trim(claim_no, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS number
  FROM claim
),
ordered AS (
  SELECT *, lag(claim_id) OVER (PARTITION BY number ORDER BY received_ts, claim_id) AS previous_claim_id
  FROM versions WHERE number IS NOT NULL
),
cells AS (
  SELECT claim_id, unnest([
    {'name': 'claim_no', 'value': claim_no::VARCHAR},
    {'name': 'member_id', 'value': member_id::VARCHAR},
    {'name': 'provider_code', 'value': provider_code::VARCHAR},
    {'name': 'claim_type', 'value': claim_type::VARCHAR},
    {'name': 'status', 'value': status::VARCHAR},
    {'name': 'service_date', 'value': service_date::VARCHAR},
    {'name': 'admit_time', 'value': admit_time::VARCHAR},
    {'name': 'billed_amount', 'value': billed_amount::VARCHAR},
    {'name': 'paid_amount', 'value': paid_amount::VARCHAR},
    {'name': 'units', 'value': units::VARCHAR},
    {'name': 'emergency_flag', 'value': emergency_flag::VARCHAR},
    {'name': 'approved', 'value': approved::VARCHAR},
    {'name': 'diagnosis_code', 'value': diagnosis_code::VARCHAR},
    {'name': 'state_code', 'value': state_code::VARCHAR},
    {'name': 'zip_code', 'value': zip_code::VARCHAR},
    {'name': 'city', 'value': city::VARCHAR},
    {'name': 'notes', 'value': notes::VARCHAR}
  ]) AS cell
  FROM versions
)
SELECT o.claim_id, new.cell.name AS column_name, o.previous_claim_id, old.cell.value AS old_value, new.cell.value AS new_value
FROM ordered o
JOIN cells new ON new.claim_id = o.claim_id
JOIN cells old ON old.claim_id = o.previous_claim_id AND old.cell.name = new.cell.name
WHERE new.cell.value IS DISTINCT FROM old.cell.value
