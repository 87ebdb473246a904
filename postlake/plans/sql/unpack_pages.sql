-- One row per record of every distinct page, with its position.
WITH pages AS (SELECT DISTINCT * FROM result_pages),
recs AS (
  SELECT run_id, term, shard, page_no, i, records[i] AS r
  FROM pages
  CROSS JOIN LATERAL (SELECT unnest(generate_series(1, len(records))) AS i) AS pos
)
SELECT run_id, term, shard, page_no, CAST(i - 1 AS INTEGER) AS position,
       CASE WHEN regexp_full_match(r.id_str, '[0-9]{1,20}')
            THEN CAST(r.id_str AS DECIMAL(20,0)) END AS post_id,
       CASE WHEN regexp_full_match(r."user".id_str, '[0-9]{1,20}')
            THEN CAST(r."user".id_str AS DECIMAL(20,0)) END AS user_id,
       r.created_at AS created_at_text
FROM recs
WHERE r IS NOT NULL
