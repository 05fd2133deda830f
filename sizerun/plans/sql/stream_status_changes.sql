-- The updates that change their offer's status.
WITH usable AS (
  SELECT source_id AS update_id, offer_id, scraped_at, received_at,
         if(is_removed, 'Removed', status) AS new_status
  FROM record_scores
  WHERE origin = 'updates' AND offer_id IS NOT NULL AND scraped_at IS NOT NULL AND new_status IS NOT NULL
), accepted AS (
  SELECT * FROM usable u
  WHERE NOT EXISTS (
    SELECT 1 FROM usable e
    WHERE e.offer_id = u.offer_id AND e.scraped_at >= u.scraped_at
      AND (e.received_at, e.update_id) < (u.received_at, u.update_id)
  )
)
SELECT update_id, offer_id, scraped_at,
       lag(new_status) OVER (PARTITION BY offer_id ORDER BY scraped_at) AS old_status, new_status
FROM accepted
QUALIFY old_status IS DISTINCT FROM new_status
