-- Each size row's status and label.
SELECT source_id AS listing_id, size, size_group, status, warning_sanction
FROM record_size_rows
WHERE origin = 'listings'
