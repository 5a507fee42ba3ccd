-- The ten newest log rows; rows without a time come last.
SELECT * FROM logs ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 10
