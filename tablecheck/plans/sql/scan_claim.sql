-- The claim table exactly as stored (receipt times as UTC wall-clock values).
SELECT * REPLACE (received_ts AT TIME ZONE 'UTC' AS received_ts) FROM claim
