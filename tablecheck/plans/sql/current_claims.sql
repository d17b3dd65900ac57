-- The newest version of each claim, with typed values and the texts that give none.
WITH upper_ascii AS (
  SELECT *, nullif(translate(trim(claim_no, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS number
  FROM claim
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY number, CASE WHEN number IS NULL THEN claim_id END ORDER BY received_ts DESC, claim_id DESC) AS place
  FROM upper_ascii
),
typed AS (
  SELECT claim_id, number, received_ts, r.service_date AS date_text, r.billed_amount AS amount_text, r.approved AS approved_text,
    CASE WHEN regexp_full_match(trim(service_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
                   AND substr(trim(service_date, ' '), 1, 4) <> '0000' THEN try_cast(substr(trim(service_date, ' '), 1, 10) AS DATE) END AS service_date,
    CASE WHEN regexp_full_match(billed_amount, '-?[0-9]+([.][0-9]+)?') THEN billed_amount::DOUBLE END AS billed_amount,
    CASE WHEN lower(trim(approved)) IN ('t', 'true', 'y', 'yes', '1') THEN true
         WHEN lower(trim(approved)) IN ('f', 'false', 'n', 'no', '0') THEN false END AS approved
  FROM ranked r WHERE place = 1
)
SELECT claim_id, number AS claim_no,
  (SELECT count(DISTINCT claim_id) FROM upper_ascii u WHERE u.number = t.number OR (t.number IS NULL AND u.claim_id = t.claim_id)) AS versions,
  received_ts, service_date, billed_amount, approved,
  list_filter([CASE WHEN service_date IS NULL AND trim(date_text, ' ') <> '' THEN 'service_date' END,
               CASE WHEN billed_amount IS NULL AND trim(amount_text, ' ') <> '' THEN 'billed_amount' END,
               CASE WHEN approved IS NULL AND trim(approved_text, ' ') <> '' THEN 'approved' END], lambda x: x IS NOT NULL) AS unreadable
FROM typed t
