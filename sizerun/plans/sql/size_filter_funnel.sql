-- Per retailer, what each size filter removes.
SELECT l.retailer, count(DISTINCT listing_id) AS n_listings, count(t.size) AS n_tokens,
       count(*) FILTER (t.size_group = 'Not Bra') AS not_bra,
       count(*) FILTER (t.size_group = 'Unknown') AS unknown_size,
       count(*) FILTER (t.size_group NOT IN ('Not Bra', 'Unknown') AND r.size IS NULL) AS category_excluded,
       count(r.size) AS kept,
       count(DISTINCT listing_id) - count(DISTINCT r.listing_id) AS lost_listings
FROM listing_dedup l
LEFT JOIN size_group t USING (listing_id)
LEFT JOIN listed_size_rows r USING (listing_id, size_pos)
GROUP BY l.retailer
