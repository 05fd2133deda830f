-- The fact table.
SELECT sales_id, product_id, retailer_id, size_id, rating, review_count, is_available, sales_amount,
       total_offered_items, available_items, availability_percentage, status,
       warning_sanction AS "Warning_Sanction"
FROM star_csv_join
