-- The products that each two retailers share.
WITH carried AS (
  SELECT retailer, brand_name, name_key, bool_or(status = 'Sanction') AS sanctioned,
         count(*) OVER (PARTITION BY retailer) AS assortment
  FROM product_offers LEFT JOIN listing_availability USING (listing_id)
  GROUP BY retailer, brand_name, name_key
)
SELECT a.retailer AS retailer_a, b.retailer AS retailer_b, count(*) AS shared_products,
       count(*) / (min(a.assortment + b.assortment) - count(*)) AS overlap,
       count(*) FILTER (a.sanctioned) AS sanctioned_a, count(*) FILTER (b.sanctioned) AS sanctioned_b
FROM carried a JOIN carried b USING (brand_name, name_key)
WHERE a.retailer < b.retailer
GROUP BY ALL
