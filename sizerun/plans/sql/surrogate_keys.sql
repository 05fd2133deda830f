-- The four keys of each size row.
SELECT listing_id, size_pos, sales_id, sales_id AS product_id, sales_id AS retailer_id, sales_id AS size_id
FROM catalog_size_rows
