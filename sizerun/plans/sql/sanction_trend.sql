-- Daily sanctions per retailer with rolling weekly rates.
WITH daily AS (
  SELECT retailer, make_timestamp(epoch_us(scraped_at))::DATE AS crawl_day, count(*) AS xl_rows,
         count(*) FILTER (warning_sanction = 'Sanction') AS sanctions
  FROM extra_large_bra_rows
  WHERE scraped_at IS NOT NULL
  GROUP BY ALL
)
SELECT *, sum(sanctions) OVER this_week / sum(xl_rows) OVER this_week AS rate_7d,
       sum(sanctions) OVER last_week / sum(xl_rows) OVER last_week AS prior_rate_7d
FROM daily
WINDOW this_week AS (PARTITION BY retailer ORDER BY crawl_day RANGE BETWEEN 6 PRECEDING AND CURRENT ROW),
       last_week AS (PARTITION BY retailer ORDER BY crawl_day RANGE BETWEEN 13 PRECEDING AND 7 PRECEDING)
