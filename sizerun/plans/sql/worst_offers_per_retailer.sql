-- Each retailer's ten most urgent bras to restock in Extra Large.
WITH offers AS (
  SELECT retailer, offer_id, product_name, count(DISTINCT size)::INT AS xl_sold_out, review_count, status
  FROM current_size_rows
  WHERE category = 'Bras' AND size_group = 'Extra Large' AND is_available = 0
  GROUP BY ALL
)
SELECT retailer,
       row_number() OVER (
         PARTITION BY retailer ORDER BY xl_sold_out DESC, review_count DESC NULLS LAST, offer_id
       )::INT AS urgency_rank,
       * EXCLUDE (retailer)
FROM offers
QUALIFY urgency_rank <= 10
