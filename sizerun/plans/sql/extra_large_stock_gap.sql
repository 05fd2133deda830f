-- Per retailer, the in-stock rate of Extra Large sizes against the others of the same bras.
WITH rates AS (
  SELECT listing_id, retailer,
         avg(is_available) FILTER (size_group = 'Extra Large') AS xl,
         avg(is_available) FILTER (size_group <> 'Extra Large') AS other
  FROM listed_size_rows
  WHERE category = 'Bras' AND stock_is_read
  GROUP BY ALL
)
SELECT retailer, count(*) AS n_listings, count(*) FILTER (xl < other) AS worse_listings,
       avg(xl) AS xl_rate, avg(other) AS other_rate, avg(xl - other) AS mean_gap,
       stddev_samp(xl - other) / sqrt(count(*)) AS std_error
FROM rates
WHERE xl IS NOT NULL AND other IS NOT NULL
GROUP BY retailer
