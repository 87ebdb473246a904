-- Pages in order per run and shard, up to the first empty or out-of-shard page.
WITH heads AS (
  SELECT term,
         CASE WHEN regexp_full_match(split_part(cursor, '-', 3), '[0-9]{1,20}')
              THEN TRY_CAST(split_part(cursor, '-', 3) AS HUGEINT) END AS newest
  FROM search_heads
), spans AS (
  SELECT term, newest, (newest - 683072231455375360) // 10 AS width
  FROM heads WHERE newest > 683072231455375360
), shards AS (
  SELECT term, CAST(i AS INTEGER) AS shard,
         CASE WHEN i = 9 THEN 683072231455375360 ELSE newest - i * width - width END AS lo,
         newest AS max_id
  FROM spans CROSS JOIN range(10) AS t(i)
), pages AS (
  SELECT run_id, term, shard, page_no, CAST(len(records) AS INTEGER) AS n_records,
         CASE WHEN regexp_full_match(records[len(records)].id_str, '[0-9]{1,20}')
              THEN CAST(records[len(records)].id_str AS HUGEINT) END AS last_id
  FROM (SELECT DISTINCT * FROM result_pages) AS p
), checked AS (
  SELECT p.*, coalesce(p.n_records > 0 AND p.last_id > s.lo AND p.last_id <= s.max_id, false) AS ok
  FROM pages p JOIN shards s ON p.term = s.term AND p.shard = s.shard
), running AS (
  SELECT *, bool_and(ok) OVER (PARTITION BY run_id, shard ORDER BY page_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS keep
  FROM checked
)
SELECT run_id, term, shard, page_no, n_records, CAST(last_id AS DECIMAL(20,0)) AS last_id
FROM running WHERE keep
