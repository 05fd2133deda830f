-- The stored size rows after the updates were appended.
SELECT row_number() OVER (ORDER BY origin, source_id, size_pos) AS sales_id, origin, source_id,
       size_pos, retailer, brand_name, category, size, size_group, is_available, status, warning_sanction
FROM appended_size_rows
