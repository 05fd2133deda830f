-- Each offer's newest listing, if it belongs to a product.
SELECT listing_id, offer_id, retailer, b.brand_name,
       array_to_string(regexp_extract_all(lower(product_name), '[\p{L}\p{Nd}]+'), ' ') AS name_key
FROM latest_listings JOIN brand_standardize b USING (listing_id)
WHERE b.brand_name <> '' AND name_key <> ''
