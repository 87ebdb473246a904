WITH tags AS (
  SELECT DISTINCT post_id, rtrim(lower(replace(replace(tag, 'Σ', 'σ'), 'İ', 'i')), ' ') AS tag FROM post_tags
), uses AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts,
       count(*)::double * (SELECT count(DISTINCT post_id) FROM tags) / (any_value(ua.n)::double * any_value(ub.n)) AS lift
FROM tags a JOIN tags b ON a.post_id = b.post_id AND a.tag < b.tag
JOIN uses ua ON ua.tag = a.tag JOIN uses ub ON ub.tag = b.tag
GROUP BY a.tag, b.tag
