-- Each raw listing once, with its lowest number and its count of copies.
SELECT min(listing_id) AS listing_id, * EXCLUDE (listing_id), count(*) AS copies
FROM listings
GROUP BY ALL
