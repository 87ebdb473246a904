-- Stored posts whose author or quoted post is missing; NULL references pass.
SELECT 'author' AS relation, CAST(p.post_id AS DECIMAL(20,0)) AS post_id,
       CAST(p.user_id AS DECIMAL(20,0)) AS missing_id
FROM posts p
WHERE p.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = p.user_id)
UNION ALL
SELECT 'quoted', CAST(p.post_id AS DECIMAL(20,0)), CAST(p.quoted_post_id AS DECIMAL(20,0))
FROM posts p
WHERE p.quoted_post_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM posts q WHERE q.post_id = p.quoted_post_id)
