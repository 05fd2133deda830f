-- The size rows as the rejoined star holds them.
SELECT sales_id, sales_id AS product_id, sales_id AS retailer_id, sales_id AS size_id,
       rating, review_count, is_available, sales_amount, total_offered_items, available_items,
       availability_percentage, status, warning_sanction, brand_name, sub_brand_name, color,
       product_name, category, subcategory, retailer, size, size_number, size_letter, size_group
FROM catalog_size_rows
