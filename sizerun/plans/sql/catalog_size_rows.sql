-- The size rows of the distinct listings, numbered in load order.
SELECT listing_id, size_pos, row_number() OVER (ORDER BY listing_id, size_pos) AS sales_id,
       * EXCLUDE (listing_id, size_pos, offer_id, scraped_at, stock_is_read)
FROM listed_size_rows
