-- The fraction of sizes in stock and its status.
SELECT listing_id, availability_percentage, status FROM listing_availability
