-- Row ids 1, 2, 3 ... in ascending post id order.
SELECT CAST(post_id AS DECIMAL(20,0)) AS post_id,
       row_number() OVER (ORDER BY post_id) AS row_id
FROM posts
