-- The styles that bras mention together.
WITH bras AS (
  SELECT listing_id FROM listing_dedup JOIN product_category c USING (listing_id)
  WHERE c.category = 'Bras'
), carried AS (
  SELECT listing_id, rule_label,
         count(*) OVER (PARTITION BY rule_label) / (SELECT count(*) FROM bras) AS own_share
  FROM bras JOIN keyword_matches ON origin = 'listings' AND source_id = listing_id
  WHERE rule_set = 'subcategory'
), pairs AS (
  SELECT a.rule_label AS label_a, b.rule_label AS label_b, count(*) AS n_listings,
         count(*) / (SELECT count(*) FROM bras) AS share, min(a.own_share * b.own_share) AS by_chance
  FROM carried a JOIN carried b ON a.listing_id = b.listing_id AND a.rule_label <= b.rule_label
  GROUP BY a.rule_label, b.rule_label
)
SELECT * EXCLUDE (by_chance), CASE WHEN label_a <> label_b THEN share / by_chance END AS lift
FROM pairs
