-- Every distinct symbol crossed with the two prefixes.
SELECT p.prefix || s.symbol AS term, p.prefix, s.symbol
FROM (SELECT DISTINCT symbol FROM watch_terms) s
CROSS JOIN (VALUES ('#'), ('$')) AS p(prefix)
