-- Each cleaned size with its number and letters.
SELECT listing_id, size_pos, size, size_number, size_letter FROM size_tokens
