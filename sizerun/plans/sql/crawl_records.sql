-- Listings and updates as one table, so that every rule is stated once for both.
SELECT 'listings' AS origin, listing_id AS source_id, * EXCLUDE (listing_id), false AS is_removed
FROM listings
UNION ALL BY NAME
SELECT DISTINCT 'updates' AS origin, update_id AS source_id, * EXCLUDE (update_id, is_removed),
       coalesce(is_removed, false) AS is_removed
FROM listing_updates
