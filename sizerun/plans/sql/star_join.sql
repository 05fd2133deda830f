-- The size rows with one key per product, retailer and size, in order of first appearance.
WITH firsts AS (
  SELECT * REPLACE (
    min(sales_id) OVER (
      PARTITION BY brand_name, sub_brand_name, color, product_name, category, subcategory
    ) AS product_id,
    min(sales_id) OVER (PARTITION BY retailer) AS retailer_id,
    min(sales_id) OVER (PARTITION BY size) AS size_id
  )
  FROM star_csv_join
)
SELECT * REPLACE (
  dense_rank() OVER (ORDER BY product_id) AS product_id,
  dense_rank() OVER (ORDER BY retailer_id) AS retailer_id,
  dense_rank() OVER (ORDER BY size_id) AS size_id
)
FROM firsts
