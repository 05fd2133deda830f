-- Daily Extra Large bra warnings and sanctions in the on-time updates.
SELECT make_timestamp(epoch_us(r.scraped_at))::DATE AS crawl_day, r.retailer, count(*) AS xl_rows,
       count(*) FILTER (warning_sanction = 'Warning') AS warnings,
       count(*) FILTER (warning_sanction = 'Sanction') AS sanctions
FROM on_time_updates JOIN record_size_rows r ON origin = 'updates' AND source_id = update_id
WHERE is_removed IS NOT TRUE AND r.category = 'Bras' AND size_group = 'Extra Large'
GROUP BY ALL
