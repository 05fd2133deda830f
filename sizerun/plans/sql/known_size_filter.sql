-- The sizes in one of the four size groups.
SELECT * FROM size_group WHERE size_group NOT IN ('Not Bra', 'Unknown')
