-- Each record that was received within 48 hours of its crawl, under its lowest number.
SELECT min(update_id) AS update_id, * EXCLUDE (update_id, received_at)
FROM listing_updates
WHERE epoch_us(received_at) - epoch_us(scraped_at) BETWEEN 0 AND 48 * 3600000000
GROUP BY ALL
