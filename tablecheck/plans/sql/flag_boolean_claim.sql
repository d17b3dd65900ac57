-- Name flags for values that read as a Boolean.
SELECT claim_id,
  CASE WHEN lower(trim(approved)) IN ('t', 'true', 'y', 'yes', '1', 'f', 'false', 'n', 'no', '0')
       THEN 'approved' END AS approved_BOOLEAN,
  CASE WHEN emergency_flag IS NOT NULL THEN 'emergency_flag' END AS emergency_flag_BOOLEAN
FROM claim
