-- claim_id and the claim_pre flags, in constraint position order.
WITH u AS (
  SELECT (SELECT count(*) FROM claim) AS n,
         (SELECT count(*) FROM (SELECT DISTINCT claim_no FROM claim)) AS d_no,
         (SELECT count(*) FROM (SELECT DISTINCT claim_id FROM claim)) AS d_id
)
SELECT claim_id,
  CASE WHEN n = d_no THEN 'claim_no' END AS claim_no_UNIQUE,
  CASE WHEN n = d_id THEN 'claim_id' END AS claim_id_UNIQUE,
  CASE WHEN member_id IS NOT NULL THEN 'member_id' END AS member_id_NOTNULL,
  CASE WHEN lower(trim(approved)) IN ('t', 'true', 'y', 'yes', '1', 'f', 'false', 'n', 'no', '0')
       THEN 'approved' END AS approved_BOOLEAN,
  coalesce(regexp_full_match(billed_amount, '-?[0-9]+(\.[0-9]+)?')
           AND try_cast(billed_amount AS DOUBLE) BETWEEN 0 AND 100000, false) AS billed_amount_RANGE,
  coalesce(units BETWEEN 1 AND 30, false) AS units_RANGE,
  coalesce(length(trim(admit_time, ' ')) <= 5, false) AS admit_time_LENGTH,
  coalesce(length(trim(diagnosis_code, ' ')) > 3, false) AS diagnosis_code_LENGTH,
  coalesce(length(trim(state_code, ' ')) = 2, false) AS state_code_LENGTH,
  'paid_amount' AS paid_amount_DATATYPE,
  'received_ts' AS received_ts_DATATYPE,
  CASE WHEN emergency_flag IS NOT NULL THEN 'emergency_flag' END AS emergency_flag_NOTNULL,
  coalesce(paid_amount >= 0.01, false) AS paid_amount_RANGE
FROM claim, u
