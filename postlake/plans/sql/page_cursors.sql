-- First and last record id by position, and the size, of every page.
SELECT run_id, term, shard, page_no,
       CASE WHEN regexp_full_match(records[1].id_str, '[0-9]{1,20}')
            THEN CAST(records[1].id_str AS DECIMAL(20,0)) END AS first_id,
       CASE WHEN regexp_full_match(records[len(records)].id_str, '[0-9]{1,20}')
            THEN CAST(records[len(records)].id_str AS DECIMAL(20,0)) END AS last_id,
       CAST(len(records) AS INTEGER) AS n_records
FROM (SELECT DISTINCT * FROM result_pages) AS pages
