-- The shortest chain of single edits from each unmapped spelling to an alias.
WITH RECURSIVE steps AS (
  SELECT brand_key, other_key FROM code_point_distances WHERE distance = 1
), reached (brand_key, hops, alias_key) USING KEY (brand_key) AS (
  SELECT brand_key, 0, brand_key FROM brand_aliases
  UNION ALL
  SELECT s.brand_key, min(hops) + 1, min(alias_key)
  FROM reached r JOIN steps s ON s.other_key = r.brand_key
  WHERE s.brand_key NOT IN (SELECT brand_key FROM recurring.reached)
  GROUP BY s.brand_key
)
SELECT r.*, a.brand_name, a.sub_brand_name
FROM reached r JOIN brand_aliases a ON a.brand_key = alias_key
WHERE hops > 0
