-- The product dimension.
SELECT brand_name, sub_brand_name, color, product_name, category, subcategory, product_id, is_available
FROM star_csv_join
