-- The unnumbered size rows of every record.
SELECT origin, source_id, r.offer_id, r.scraped_at, r.available_size IS NOT NULL AS stock_is_read,
       t.size_pos, b.brand_name, b.sub_brand_name, r.color, r.product_name, l.category,
       l.subcategory, r.retailer, t.size, t.size_number, t.size_letter, t.size_group,
       l.color_group, t.is_available, m.sales_amount, m.rating, m.review_count,
       r.total_offered_items, r.available_items, r.availability_percentage, r.status,
       CASE WHEN t.size_group = 'Extra Large' AND r.status <> 'OK' THEN r.status
            ELSE '' END AS warning_sanction,
       regexp_replace(r.total_sizes, ',[[:space:]]*', ',', 'g') AS total_sizes,
       coalesce(regexp_replace(r.available_size, ',[[:space:]]*', ',', 'g'), '') AS available_size
FROM record_scores r
JOIN record_labels l USING (origin, source_id)
JOIN record_brands b USING (origin, source_id)
JOIN record_measures m USING (origin, source_id)
JOIN record_tokens t USING (origin, source_id)
WHERE t.size_group NOT IN ('Not Bra', 'Unknown')
  AND NOT (t.size IN ('2', '4', '10', '12', '14')
           AND coalesce(l.category, 'Bras') IN ('Bras', 'Bralette'))
