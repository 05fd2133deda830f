-- Supplied categories crossed with those of the keyword rules.
SELECT l.category AS supplied_category, rule_category, count(*) AS n_listings,
       count(*) / sum(count(*)) OVER (PARTITION BY l.category) AS supplied_share,
       coalesce(l.category = rule_category, false) AS agrees, min(listing_id) AS example_listing_id
FROM listing_dedup l JOIN record_labels ON origin = 'listings' AND source_id = listing_id
WHERE l.category IS NOT NULL
GROUP BY l.category, rule_category
