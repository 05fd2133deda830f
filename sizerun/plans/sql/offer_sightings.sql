-- The first loaded listing of each offer and crawl time, with its status.
SELECT l.*, a.status
FROM listings l LEFT JOIN listing_availability a USING (listing_id)
WHERE offer_id IS NOT NULL AND scraped_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY offer_id, scraped_at ORDER BY listing_id) = 1
