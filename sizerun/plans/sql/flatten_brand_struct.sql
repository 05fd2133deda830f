-- Each listing's brand and sub-brand.
SELECT listing_id, brand_name, sub_brand_name FROM brand_standardize
