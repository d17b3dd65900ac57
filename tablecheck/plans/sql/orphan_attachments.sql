-- Attachments with a null claim_id or one that no claim row carries.
SELECT file_id, claim_id, 'missing key' AS reason FROM attachment WHERE claim_id IS NULL
UNION ALL
SELECT a.file_id, a.claim_id, 'unknown key' FROM attachment a
WHERE a.claim_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM claim c WHERE c.claim_id = a.claim_id)
