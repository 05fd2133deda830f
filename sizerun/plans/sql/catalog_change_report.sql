-- The offers that the updates add, remove or change.
SELECT offer_id,
       CASE WHEN b.listing_id IS NULL THEN 'added' WHEN a.source_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       CASE WHEN change_kind <> 'changed' THEN '' ELSE concat_ws(',',
         CASE WHEN a.product_name IS DISTINCT FROM b.product_name THEN 'product_name' END,
         CASE WHEN a.brand_name IS DISTINCT FROM b.brand_name THEN 'brand_name' END,
         CASE WHEN a.color IS DISTINCT FROM b.color THEN 'color' END,
         CASE WHEN a.total_sizes IS DISTINCT FROM b.total_sizes THEN 'total_sizes' END,
         CASE WHEN a.available_size IS DISTINCT FROM b.available_size THEN 'available_size' END,
         CASE WHEN a.mrp IS DISTINCT FROM b.mrp THEN 'mrp' END
       ) END AS changed_columns,
       s.status AS status_before, a.status AS status_after
FROM latest_listings b
LEFT JOIN listing_availability s USING (listing_id)
FULL JOIN current_versions a USING (offer_id)
WHERE change_kind <> 'changed' OR changed_columns <> ''
