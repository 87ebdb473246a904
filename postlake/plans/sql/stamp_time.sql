-- One fixed audit time on every pending row.
SELECT staging_id, TIMESTAMP '2016-04-03 00:00:00' AS stamped_at
FROM staging
WHERE processed_at IS NULL
