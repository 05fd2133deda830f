-- Each run of sightings in which an Extra Large size was sold out.
WITH observed AS (
  SELECT DISTINCT offer_id, size, scraped_at, is_available
  FROM listed_size_rows
  WHERE size_group = 'Extra Large' AND stock_is_read
    AND listing_id IN (SELECT listing_id FROM offer_sightings)
), numbered AS (
  SELECT *, sum(is_available) OVER so_far AS spell, lead(scraped_at) OVER so_far AS next_at
  FROM observed
  WINDOW so_far AS (PARTITION BY offer_id, size ORDER BY scraped_at)
)
SELECT offer_id, size, min(scraped_at) AS started_at, max(scraped_at) AS last_seen_at,
       last(next_at ORDER BY scraped_at) AS restocked_at, count(*) AS n_sightings
FROM numbered
WHERE is_available = 0
GROUP BY offer_id, size, spell
