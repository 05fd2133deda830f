-- Each unmapped spelling with its closest alias.
WITH unmapped AS (
  SELECT brand_key, count(*) AS n_rows FROM brand_standardize
  WHERE NOT is_mapped AND brand_key <> ''
  GROUP BY brand_key
), nearest AS (
  SELECT d.brand_key, other_key AS nearest_key, a.brand_name AS suggested_brand, distance
  FROM code_point_distances d JOIN brand_aliases a ON a.brand_key = other_key
  WHERE distance <= 2
  QUALIFY row_number() OVER (PARTITION BY d.brand_key ORDER BY distance, other_key) = 1
)
SELECT * FROM unmapped LEFT JOIN nearest USING (brand_key)
