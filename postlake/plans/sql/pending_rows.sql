-- Staging rows without a processed time.
SELECT staging_id, payload, ingested_at
FROM staging
WHERE processed_at IS NULL
