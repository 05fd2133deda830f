-- One row per product.
SELECT min(offer_id) AS first_offer_id, brand_name, name_key, count(*) AS n_offers,
       count(DISTINCT retailer) AS n_retailers, count(DISTINCT color_group)::INT AS n_color_groups
FROM product_offers JOIN color_family USING (listing_id)
GROUP BY brand_name, name_key
