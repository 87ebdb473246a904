-- Ten equal descending shards from each term's newest id down to the floor.
WITH heads AS (
  SELECT term,
         CASE WHEN regexp_full_match(split_part(cursor, '-', 3), '[0-9]{1,20}')
              THEN TRY_CAST(split_part(cursor, '-', 3) AS HUGEINT) END AS newest
  FROM search_heads
), spans AS (
  SELECT term, newest, (newest - 683072231455375360) // 10 AS width
  FROM heads
  WHERE newest > 683072231455375360
)
SELECT term,
       CAST(i AS INTEGER) AS shard,
       CAST(CASE WHEN i = 9 THEN 683072231455375360 ELSE newest - i * width - width END
            AS DECIMAL(20,0)) AS lo,
       CAST(newest - i * width AS DECIMAL(20,0)) AS hi,
       CAST(newest AS DECIMAL(20,0)) AS max_id
FROM spans CROSS JOIN range(10) AS t(i)
