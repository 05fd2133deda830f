-- The number of nulls in each raw column.
SELECT count(*) - count(COLUMNS(* EXCLUDE (listing_id))) AS "\0"
FROM listings
