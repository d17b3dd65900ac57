-- claim_no values in more than one row, with distinct claim ids among them.
SELECT claim_no, count(*) AS rows, count(DISTINCT claim_id) AS distinct_claim_ids
FROM claim GROUP BY claim_no HAVING count(*) > 1
