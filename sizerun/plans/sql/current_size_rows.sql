-- The size rows of each offer's newest listing, if its stock list was read.
SELECT * FROM listed_size_rows
WHERE stock_is_read AND listing_id IN (SELECT listing_id FROM latest_listings)
