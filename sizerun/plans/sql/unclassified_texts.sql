-- The lower-cased texts of each listing and rule set that the standing rules leave open.
WITH labelled AS (
  SELECT l.*, r.rule_category, r.subcategory AS style, r.color_group
  FROM listings l JOIN record_labels r ON origin = 'listings' AND source_id = listing_id
)
SELECT listing_id, 'category' AS rule_set, lower(product_name) AS text
FROM labelled WHERE category IS NULL AND rule_category = 'Other'
UNION ALL
SELECT listing_id, 'subcategory', lower(unnest([product_name, description]))
FROM labelled WHERE style IS NULL
UNION ALL
SELECT listing_id, 'color', lower(color) FROM labelled WHERE color_group = 'unknown'
