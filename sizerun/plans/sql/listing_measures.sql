-- Each listing's measures as numbers.
SELECT source_id AS listing_id, sales_amount, rating, review_count
FROM record_measures
WHERE origin = 'listings'
