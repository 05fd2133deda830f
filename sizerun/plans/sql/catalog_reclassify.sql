-- The size rows relabelled by the alias chains and the draft rules.
WITH relabelled AS (
  SELECT s.sales_id, s.listing_id, s.size,
         coalesce(a.brand_name, s.brand_name) AS brand_name,
         coalesce(a.sub_brand_name, s.sub_brand_name) AS sub_brand_name,
         coalesce(d.category, s.category) AS category,
         coalesce(d.subcategory, s.subcategory) AS subcategory,
         coalesce(d.color_group, s.color_group) AS color_group
  FROM catalog_size_rows s
  JOIN brand_standardize b USING (listing_id)
  LEFT JOIN brand_alias_chains a ON a.brand_key = b.brand_key
  LEFT JOIN (
    SELECT listing_id,
           max(rule_label) FILTER (rule_set = 'category') AS category,
           max(rule_label) FILTER (rule_set = 'subcategory') AS subcategory,
           max(rule_label) FILTER (rule_set = 'color') AS color_group
    FROM draft_rule_matches
    GROUP BY listing_id
  ) d ON d.listing_id = s.listing_id
)
SELECT n.*,
       concat_ws(',',
         CASE WHEN n.brand_name IS DISTINCT FROM o.brand_name THEN 'brand_name' END,
         CASE WHEN n.sub_brand_name IS DISTINCT FROM o.sub_brand_name THEN 'sub_brand_name' END,
         CASE WHEN n.category IS DISTINCT FROM o.category THEN 'category' END,
         CASE WHEN n.subcategory IS DISTINCT FROM o.subcategory THEN 'subcategory' END,
         CASE WHEN n.color_group IS DISTINCT FROM o.color_group THEN 'color_group' END
       ) AS changed_columns,
       CASE WHEN n.size IN ('2', '4', '10', '12', '14') AND n.category IN ('Bras', 'Bralette')
            THEN 'removed' WHEN changed_columns <> '' THEN 'updated' ELSE 'unchanged' END AS outcome
FROM relabelled n JOIN catalog_size_rows o ON o.sales_id = n.sales_id
