-- The edit distance between each unmapped brand key and every key of about its length.
-- DuckDB counts bytes, so each pair's characters are first replaced by one-byte stand-ins.
WITH unmapped AS (
  SELECT DISTINCT brand_key FROM brand_standardize WHERE NOT is_mapped AND length(brand_key) >= 5
), others AS (
  SELECT brand_key AS other_key, false AS is_alias FROM unmapped
  UNION ALL
  SELECT brand_key, true FROM brand_aliases WHERE length(brand_key) >= 5
), pairs AS (
  SELECT *, array_to_string(list_distinct(regexp_extract_all(brand_key || other_key, '[^[:ascii:]]')), '') AS wide
  FROM unmapped JOIN others ON abs(length(brand_key) - length(other_key)) <= 2
)
SELECT brand_key, other_key, is_alias,
       levenshtein(
         translate(brand_key, coalesce(wide, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
         translate(other_key, coalesce(wide, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
       )::INT AS distance
FROM pairs
