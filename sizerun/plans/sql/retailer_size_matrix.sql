-- Each retailer's rows and in-stock rate per size group.
SELECT retailer,
       count(*) FILTER (size_group = 'Small') AS small_rows,
       count(*) FILTER (size_group = 'Medium') AS medium_rows,
       count(*) FILTER (size_group = 'Large') AS large_rows,
       count(*) FILTER (size_group = 'Extra Large') AS xl_rows,
       avg(is_available) FILTER (size_group = 'Small') AS small_rate,
       avg(is_available) FILTER (size_group = 'Medium') AS medium_rate,
       avg(is_available) FILTER (size_group = 'Large') AS large_rate,
       avg(is_available) FILTER (size_group = 'Extra Large') AS xl_rate
FROM listed_size_rows
GROUP BY retailer
