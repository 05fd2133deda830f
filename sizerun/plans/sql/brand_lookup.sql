-- Each brand spelling with its dictionary entry.
SELECT brand_key, brand_name, sub_brand_name, is_mapped, count(*) AS n_rows
FROM brand_standardize
GROUP BY ALL
