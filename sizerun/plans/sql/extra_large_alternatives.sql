-- For each sold-out Extra Large size, the other retailers that stock it and their best offer.
WITH offered AS (
  SELECT p.offer_id, p.retailer, p.brand_name, name_key, upper(size) AS size,
         CASE WHEN sales_amount > 0 THEN sales_amount END AS price, max(is_available) AS in_stock
  FROM product_offers p JOIN current_size_rows USING (listing_id)
  WHERE size_group = 'Extra Large' AND p.retailer IS NOT NULL
  GROUP BY ALL
)
SELECT a.offer_id, a.size, a.retailer, count(DISTINCT b.retailer) AS n_retailers,
       first(b.offer_id ORDER BY b.price NULLS LAST, b.offer_id) AS best_offer_id,
       min(b.price) AS best_price
FROM offered a
LEFT JOIN offered b ON a.brand_name = b.brand_name AND a.name_key = b.name_key AND a.size = b.size
                   AND a.retailer <> b.retailer AND b.in_stock = 1
WHERE a.in_stock = 0
GROUP BY ALL
