-- Each offer's current listing.
SELECT offer_id, origin, source_id, scraped_at, product_name, brand_name, retailer, description, color,
       total_sizes, available_size, mrp, rating, review_count, category, subcategory, page_url
FROM current_versions
