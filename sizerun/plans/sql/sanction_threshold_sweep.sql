-- Each retailer's sanctions and rank at every threshold.
SELECT retailer, threshold_pct, count(*) AS xl_rows,
       count(*) FILTER (round(availability_percentage * 100) < threshold_pct) AS sanctions,
       rank() OVER (PARTITION BY threshold_pct ORDER BY sanctions DESC)::INT AS sanction_rank
FROM (SELECT *, unnest(range(5, 101, 5))::INT AS threshold_pct FROM extra_large_bra_rows)
GROUP BY retailer, threshold_pct
