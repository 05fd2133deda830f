-- Per retailer, the listings by status before and after correcting their size lists.
WITH bra_rows AS (SELECT listing_id, count(*) AS n FROM extra_large_bra_rows GROUP BY listing_id)
SELECT retailer, status, corrected_status, count(*) AS n_listings,
       coalesce(sum(n), 0)::BIGINT AS xl_bra_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY retailer) AS retailer_share
FROM listing_dedup
JOIN listing_availability USING (listing_id)
JOIN corrected_availability USING (listing_id)
LEFT JOIN bra_rows USING (listing_id)
GROUP BY retailer, status, corrected_status
