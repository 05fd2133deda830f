-- Each listing's material or style.
SELECT listing_id, r.subcategory, l.subcategory IS NOT NULL AS is_supplied
FROM listings l JOIN record_labels r ON origin = 'listings' AND source_id = listing_id
