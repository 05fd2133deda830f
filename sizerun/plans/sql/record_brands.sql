-- Each record's standard brand.
SELECT origin, source_id,
       lower(trim(r.brand_name, ' ')) AS brand_key,
       coalesce(a.brand_name, lower(trim(r.brand_name, ' '))) AS brand_name,
       coalesce(a.sub_brand_name, '') AS sub_brand_name,
       a.brand_key IS NOT NULL AS is_mapped
FROM crawl_records r LEFT JOIN brand_aliases a ON a.brand_key = lower(trim(r.brand_name, ' '))
