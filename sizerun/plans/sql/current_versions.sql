-- Each offer's winning version, unless that is a removal.
SELECT * FROM record_scores
WHERE offer_id IS NOT NULL AND scraped_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY scraped_at DESC, origin, source_id) = 1
    AND NOT is_removed
