-- The fact table, which its CSV files must give back unchanged.
SELECT * FROM fact_product_sales
