-- Every offered token of every listing.
SELECT source_id AS listing_id, size_pos, raw_token, size, size_number, size_letter, is_available
FROM record_tokens
WHERE origin = 'listings'
