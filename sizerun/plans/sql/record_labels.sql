-- Each record's category, subcategory and colour family.
WITH winners AS (
  SELECT origin, source_id,
         arg_min(rule_label, place) FILTER (rule_set = 'category') AS by_name,
         arg_min(rule_label, place) FILTER (rule_set = 'subcategory') AS style,
         arg_min(rule_label, place) FILTER (rule_set = 'color') AS family
  FROM keyword_matches
  GROUP BY ALL
)
SELECT origin, source_id,
       CASE WHEN product_name IS NOT NULL THEN coalesce(by_name, 'Other') END AS rule_category,
       coalesce(category, rule_category) AS category,
       coalesce(subcategory, style) AS subcategory,
       coalesce(family, 'unknown') AS color_group
FROM crawl_records LEFT JOIN winners USING (origin, source_id)
