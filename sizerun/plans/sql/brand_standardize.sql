-- Each listing's standard brand.
SELECT source_id AS listing_id, brand_key, brand_name, sub_brand_name, is_mapped
FROM record_brands
WHERE origin = 'listings'
