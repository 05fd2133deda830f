-- Each brand as written and as looked up.
SELECT listing_id, brand_name, lower(trim(brand_name, ' ')) AS brand_key FROM listings
