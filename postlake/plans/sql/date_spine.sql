-- Days d with start_date < d <= end_date, each (term, day) once.
SELECT DISTINCT term,
       CAST(start_date + CAST(k AS INTEGER) AS DATE) AS day,
       CAST(start_date + CAST(k AS INTEGER) - 1 AS DATE) AS since,
       CAST(start_date + CAST(k AS INTEGER) AS DATE) AS until
FROM day_ranges
CROSS JOIN LATERAL (
  SELECT unnest(generate_series(1, CAST(end_date - start_date AS BIGINT))) AS k
) AS days
WHERE end_date > start_date
