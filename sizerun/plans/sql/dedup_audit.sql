-- Row counts before and after exact repeats are removed.
SELECT (SELECT count(*) FROM listings) AS original_rows,
       count(*) AS cleaned_rows,
       (SELECT count(*) FROM listings) - count(*) AS removed_rows
FROM listing_dedup
