-- Retailers ranked by the lower end of the Wilson interval of their sanction rate.
WITH rates AS (
  SELECT retailer, count(DISTINCT listing_id) AS n,
         count(DISTINCT listing_id) FILTER (status = 'Sanction') AS sanctioned,
         sanctioned / n AS p, 1.96::DOUBLE AS z
  FROM current_size_rows
  WHERE category = 'Bras' AND size_group = 'Extra Large'
  GROUP BY retailer
)
SELECT retailer, n AS n_listings, sanctioned, p AS sanction_rate,
       if(p = 0, 0, p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)))
         / (1 + z * z / n) AS rate_floor,
       rank() OVER (ORDER BY rate_floor DESC)::INT AS rate_rank
FROM rates
