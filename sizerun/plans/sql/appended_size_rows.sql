-- The size rows of the listings, then those of the updates that repeat nothing.
WITH firsts AS (
  SELECT origin, source_id
  FROM crawl_records
  WHERE NOT is_removed
  QUALIFY row_number() OVER (
    PARTITION BY product_name, brand_name, retailer, description, color, total_sizes, available_size,
                 mrp, rating, review_count, category, subcategory, page_url, offer_id, scraped_at
    ORDER BY origin, source_id
  ) = 1
)
SELECT * FROM record_size_rows JOIN firsts USING (origin, source_id)
