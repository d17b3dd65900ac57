-- claim numbers with more than one staging row id, and their receipt span (UTC wall-clock values).
SELECT claim_no, count(DISTINCT claim_id) AS versions,
       min(received_ts) AT TIME ZONE 'UTC' AS first_received_ts,
       max(received_ts) AT TIME ZONE 'UTC' AS last_received_ts
FROM claim WHERE claim_no IS NOT NULL
GROUP BY claim_no HAVING count(DISTINCT claim_id) > 1
