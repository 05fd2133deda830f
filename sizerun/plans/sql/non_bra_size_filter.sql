-- The sizes that aren't letter or panty sizes.
SELECT listing_id, size_pos, size FROM size_group WHERE size_group <> 'Not Bra'
