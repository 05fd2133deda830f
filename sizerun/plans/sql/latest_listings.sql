-- Each offer's newest listing.
SELECT offer_id, * EXCLUDE (offer_id, status),
       count(*) OVER offer AS n_sightings, min(scraped_at) OVER offer AS first_seen_at
FROM offer_sightings
WINDOW offer AS (PARTITION BY offer_id)
QUALIFY scraped_at = max(scraped_at) OVER offer
