WITH RECURSIVE threads AS (
  SELECT post_id, post_id AS root_post_id, 0 AS depth FROM posts
  WHERE quoted_post_id IS NULL OR quoted_post_id NOT IN (SELECT post_id FROM posts)
  UNION ALL
  SELECT p.post_id, t.root_post_id, t.depth + 1 FROM posts p JOIN threads t ON p.quoted_post_id = t.post_id
)
SELECT p.post_id, t.root_post_id, t.depth,
       CASE WHEN t.root_post_id IS NOT NULL THEN count(*) OVER (PARTITION BY t.root_post_id) END AS thread_posts
FROM posts p LEFT JOIN threads t USING (post_id)
