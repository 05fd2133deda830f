-- Each record with its availability, rounded in whole numbers; null without a size list.
WITH counted AS (
  SELECT *,
         len(string_split(total_sizes, ','))::INT AS total_offered_items,
         coalesce(len(string_split(available_size, ',')), -1)::INT AS available_items,
         sign(available_items) * (
           (200 * abs(available_items) + total_offered_items) // (2 * total_offered_items)
         ) AS percent_in_stock
  FROM crawl_records
)
SELECT *,
       (percent_in_stock / 100)::FLOAT AS availability_percentage,
       CASE WHEN percent_in_stock < 30 THEN 'Sanction'
            WHEN percent_in_stock < 50 THEN 'Warning'
            WHEN percent_in_stock >= 50 THEN 'OK' END AS status
FROM counted
