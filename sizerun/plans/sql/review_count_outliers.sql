-- Each review count as written and as a plausible number.
SELECT listing_id, l.review_count AS raw_review_count, m.review_count
FROM listings l JOIN listing_measures m USING (listing_id)
