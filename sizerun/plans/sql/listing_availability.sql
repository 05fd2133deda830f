-- The availability of each listing that has a size list.
SELECT source_id AS listing_id, total_offered_items, available_items, availability_percentage, status
FROM record_scores
WHERE origin = 'listings' AND total_sizes IS NOT NULL
