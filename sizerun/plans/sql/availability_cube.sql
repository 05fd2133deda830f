-- Availability by retailer, category and size group with all subtotals.
SELECT grouping(retailer, category, size_group)::INT AS grouping_level,
       retailer, category, size_group, count(*) AS n_rows,
       count(*) FILTER (is_available = 1) AS available_rows,
       count(*) FILTER (status = 'Sanction') AS sanction_rows,
       count(DISTINCT listing_id) AS n_listings
FROM listed_size_rows
GROUP BY CUBE (retailer, category, size_group)
HAVING count(*) > 0
