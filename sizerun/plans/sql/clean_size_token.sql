-- Each offered token before and after cleaning.
SELECT listing_id, size_pos, raw_token, size FROM size_tokens
