-- The checks that each listing fails.
WITH checked AS (
  SELECT listing_id, concat_ws(',',
    CASE WHEN coalesce(trim(product_name, ' '), '') = '' THEN 'no_name' END,
    CASE WHEN coalesce(trim(brand_name, ' '), '') = '' THEN 'no_brand' END,
    CASE WHEN coalesce(trim(retailer, ' '), '') = '' THEN 'no_retailer' END,
    CASE WHEN coalesce(trim(total_sizes, ' '), '') = '' THEN 'no_sizes' END,
    CASE WHEN available_size IS NULL THEN 'no_stock_list' END,
    CASE WHEN len(string_split(available_size, ',')) > len(string_split(total_sizes, ','))
         THEN 'overstocked' END,
    CASE WHEN l.mrp IS NOT NULL AND m.sales_amount IS NULL THEN 'bad_price' END,
    CASE WHEN l.rating IS NOT NULL AND m.rating IS NULL THEN 'bad_rating' END,
    CASE WHEN l.review_count IS NOT NULL AND m.review_count IS NULL THEN 'bad_review_count' END
  ) AS reasons
  FROM listings l JOIN listing_measures m USING (listing_id)
)
SELECT listing_id, reasons = '' AS is_valid, reasons FROM checked
