-- The size rows of the distinct listings, with their offer and crawl time.
SELECT source_id AS listing_id, * EXCLUDE (origin, source_id)
FROM record_size_rows
WHERE origin = 'listings' AND source_id IN (SELECT listing_id FROM listing_dedup)
