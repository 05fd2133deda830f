-- The sightings that lack an Extra Large size of the one before.
WITH extra_large AS (
  SELECT listing_id, list(DISTINCT upper(size)) AS sizes
  FROM size_group
  WHERE size_group = 'Extra Large'
  GROUP BY listing_id
), paired AS (
  SELECT offer_id, scraped_at, retailer, status AS status_after, coalesce(sizes, []) AS kept,
         lag(sizes) OVER offer AS earlier, lag(status) OVER offer AS status_before
  FROM offer_sightings LEFT JOIN extra_large USING (listing_id)
  WHERE total_sizes IS NOT NULL AND available_size IS NOT NULL
  WINDOW offer AS (PARTITION BY offer_id ORDER BY scraped_at)
), cuts AS (
  SELECT *, list_sort([size FOR size IN earlier IF NOT list_contains(kept, size)]) AS dropped
  FROM paired
)
SELECT offer_id, scraped_at, retailer, array_to_string(dropped, ',') AS dropped_sizes,
       len(dropped)::INT AS n_dropped, status_before, status_after,
       status_before <> status_after AND (status_before = 'Sanction' OR status_after = 'OK') AS improved
FROM cuts
WHERE len(dropped) > 0
