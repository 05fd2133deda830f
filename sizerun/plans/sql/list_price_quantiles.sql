-- Exact price quartiles per category and size group.
SELECT category, size_group, count(*) AS n_listings, quantile_cont(price, 0.25) AS p25,
       quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75
FROM (
  SELECT DISTINCT listing_id, category, size_group, sales_amount::DOUBLE AS price
  FROM listed_size_rows
  WHERE sales_amount > 0
)
GROUP BY ALL
