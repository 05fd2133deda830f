-- Each bra listing judged on its Extra Large sizes alone.
WITH counted AS (
  SELECT listing_id, retailer, status, count(DISTINCT size)::INT AS xl_sizes,
         (count(DISTINCT size) FILTER (is_available = 1))::INT AS xl_in_stock
  FROM extra_large_bra_rows
  GROUP BY ALL
)
SELECT listing_id, retailer, xl_sizes, xl_in_stock,
       ((200 * xl_in_stock + xl_sizes) // (2 * xl_sizes)) / 100 AS xl_ratio,
       CASE WHEN xl_ratio < 0.3 THEN 'Sanction' WHEN xl_ratio < 0.5 THEN 'Warning' ELSE 'OK' END AS xl_status,
       status,
       CASE WHEN status = xl_status THEN 'same'
            WHEN status = 'Sanction' OR xl_status = 'OK' THEN 'too_harsh'
            ELSE 'too_mild' END AS verdict
FROM counted
