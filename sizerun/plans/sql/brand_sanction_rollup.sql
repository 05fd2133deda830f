-- Warned and sanctioned listings by sub-brand, brand and overall.
SELECT CASE grouping(brand_name, sub_brand_name)
         WHEN 0 THEN 'sub_brand' WHEN 1 THEN 'brand' ELSE 'total' END AS rollup_level,
       brand_name, sub_brand_name, count(*) AS n_listings,
       count(*) FILTER (status = 'Warning') AS warned,
       count(*) FILTER (status = 'Sanction') AS sanctioned,
       sanctioned / n_listings AS sanction_rate,
       count(DISTINCT retailer) FILTER (status = 'Sanction') AS sanctioned_retailers
FROM (SELECT DISTINCT listing_id, brand_name, sub_brand_name, retailer, status FROM extra_large_bra_rows)
GROUP BY ROLLUP (brand_name, sub_brand_name)
HAVING count(*) > 0
