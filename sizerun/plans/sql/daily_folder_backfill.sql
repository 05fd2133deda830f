-- What each crawl day held before and after the updates were added.
SELECT make_timestamp(epoch_us(scraped_at))::DATE AS crawl_day,
       count(*) FILTER (origin = 'listings') AS rows_before, count(*) AS rows_after,
       count(*) FILTER (warning_sanction = 'Sanction') AS sanctions_after,
       rows_after > rows_before AS rewritten
FROM appended_size_rows
GROUP BY crawl_day
