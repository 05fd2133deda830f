-- The lengths of both size lists.
SELECT listing_id, total_offered_items, available_items FROM listing_availability
