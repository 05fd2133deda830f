-- Each listing's category.
SELECT listing_id, r.category, l.category IS NOT NULL AS is_supplied
FROM listings l JOIN record_labels r ON origin = 'listings' AND source_id = listing_id
