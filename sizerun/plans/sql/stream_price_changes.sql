-- The updates whose price differs from their offer's newest listing.
SELECT source_id AS update_id, u.offer_id, u.retailer, b.brand_name, listed.sales_amount AS old_price,
       sent.sales_amount AS new_price, new_price::DOUBLE / old_price::DOUBLE AS price_ratio
FROM crawl_records u
JOIN record_brands b USING (origin, source_id)
JOIN record_measures sent USING (origin, source_id)
JOIN latest_listings l ON l.offer_id = u.offer_id
JOIN listing_measures listed USING (listing_id)
WHERE origin = 'updates' AND NOT is_removed AND u.scraped_at > l.scraped_at
  AND old_price > 0 AND new_price > 0 AND old_price <> new_price
