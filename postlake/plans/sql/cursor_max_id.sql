-- Third dash-separated field of the cursor, when it is 1 to 20 digits.
SELECT term, cursor,
       CASE WHEN regexp_full_match(split_part(cursor, '-', 3), '[0-9]{1,20}')
            THEN TRY_CAST(split_part(cursor, '-', 3) AS DECIMAL(20,0)) END AS newest_id
FROM search_heads
