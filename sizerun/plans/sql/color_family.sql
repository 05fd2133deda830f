-- Each listing's colour family.
SELECT listing_id, color, color_group
FROM listings JOIN record_labels ON origin = 'listings' AND source_id = listing_id
