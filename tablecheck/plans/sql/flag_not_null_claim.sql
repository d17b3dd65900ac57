-- Name flags for present member_id, claim_no and notes.
SELECT claim_id,
  CASE WHEN member_id IS NOT NULL THEN 'member_id' END AS member_id_NOTNULL,
  CASE WHEN claim_no IS NOT NULL THEN 'claim_no' END AS claim_no_NOTNULL,
  CASE WHEN notes IS NOT NULL THEN 'notes' END AS notes_NOTNULL
FROM claim
