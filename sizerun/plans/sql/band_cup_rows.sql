-- The bra size rows that have a two-digit band and a cup from A to K.
SELECT *, size_number AS band, upper(size_letter) AS cup
FROM listed_size_rows
WHERE category = 'Bras' AND regexp_full_match(size, '\d\d[A-Ka-k]+')
