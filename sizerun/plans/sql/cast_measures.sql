-- The measures and counts in their published types.
SELECT listing_id, sales_amount, rating, review_count, total_offered_items, available_items
FROM listing_measures JOIN listing_availability USING (listing_id)
