-- One row per offered token.
SELECT listing_id, size_pos, raw_token FROM size_tokens
