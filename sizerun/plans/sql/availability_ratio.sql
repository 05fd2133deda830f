-- The fraction of sizes in stock.
SELECT listing_id, availability_percentage FROM listing_availability
