-- Each streamed sanction with the first restock within 72 hours.
WITH scored AS (
  SELECT s.offer_id, s.scraped_at, s.status
  FROM on_time_updates JOIN record_scores s ON origin = 'updates' AND source_id = update_id
  WHERE s.offer_id IS NOT NULL AND s.total_sizes IS NOT NULL AND s.available_size IS NOT NULL
    AND NOT s.is_removed
)
SELECT s.offer_id, s.scraped_at AS sanctioned_at, min(r.scraped_at) AS recovered_at
FROM scored s
LEFT JOIN scored r ON r.offer_id = s.offer_id AND r.status <> 'Sanction'
  AND epoch_us(r.scraped_at) - epoch_us(s.scraped_at) BETWEEN 1 AND 72 * 3600000000
WHERE s.status = 'Sanction'
GROUP BY ALL
