-- The fact table of the star of entities.
SELECT sales_id, product_id, retailer_id, size_id, rating, review_count, is_available, sales_amount,
       total_offered_items, available_items, availability_percentage, status, warning_sanction
FROM star_join
