-- Search text of each collection day window.
SELECT DISTINCT term,
       CAST(start_date + CAST(k AS INTEGER) AS DATE) AS day,
       term || ' since:' || strftime(start_date + CAST(k AS INTEGER) - 1, '%Y-%m-%d')
            || ' until:' || strftime(start_date + CAST(k AS INTEGER), '%Y-%m-%d') AS query
FROM day_ranges
CROSS JOIN LATERAL (
  SELECT unnest(generate_series(1, CAST(end_date - start_date AS BIGINT))) AS k
) AS days
WHERE end_date > start_date
