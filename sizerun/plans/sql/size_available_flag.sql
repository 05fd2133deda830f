-- Each cleaned size and whether it is in stock.
SELECT listing_id, size_pos, size, is_available FROM size_tokens
