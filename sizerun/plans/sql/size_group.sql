-- Each cleaned size with its group.
SELECT source_id AS listing_id, size_pos, size, size_group FROM record_tokens WHERE origin = 'listings'
