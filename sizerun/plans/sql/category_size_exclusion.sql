-- The known sizes without the dress sizes of bras.
SELECT source_id AS listing_id, category, size FROM record_size_rows WHERE origin = 'listings'
