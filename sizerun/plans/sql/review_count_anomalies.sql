-- The review counts far above their offer's median.
SELECT listing_id, offer_id, m.review_count,
       median(m.review_count::DOUBLE) OVER offer AS median_reviews, count(*) OVER offer AS n_listings
FROM listing_dedup JOIN listing_measures m USING (listing_id)
WHERE offer_id IS NOT NULL AND m.review_count >= 0
WINDOW offer AS (PARTITION BY offer_id)
QUALIFY n_listings >= 3 AND m.review_count > 10 * (median_reviews + 1)
