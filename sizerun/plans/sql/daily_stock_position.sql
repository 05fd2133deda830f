-- Each retailer's offers by status at the end of each day.
WITH used AS (
  SELECT *, make_timestamp(epoch_us(scraped_at))::DATE AS seen_day
  FROM offer_sightings
  WHERE total_sizes IS NOT NULL AND available_size IS NOT NULL
), standing AS (
  SELECT *
  FROM (SELECT *, seen_day + unnest(range(7))::INT AS stock_day FROM used)
  QUALIFY row_number() OVER (PARTITION BY offer_id, stock_day ORDER BY scraped_at DESC) = 1
)
SELECT stock_day, retailer, count(*) AS n_offers,
       count(*) FILTER (status = 'Warning') AS warning_offers,
       count(*) FILTER (status = 'Sanction') AS sanction_offers,
       count(*) FILTER (seen_day < stock_day) AS carried_offers
FROM standing
WHERE stock_day <= (SELECT max(seen_day) FROM used)
GROUP BY ALL
