-- The size dimension.
SELECT size, size_number, size_letter, is_available, size_id, size_group FROM star_csv_join
