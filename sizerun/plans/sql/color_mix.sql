-- Each colour family's share, stock and commonest colour per category and size group.
WITH counted AS (
  SELECT *, count(*) OVER (PARTITION BY category, size_group, color) AS color_rows
  FROM listed_size_rows
)
SELECT category, size_group, color_group, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY category, size_group) AS share,
       avg(is_available) AS in_stock_rate,
       first(color ORDER BY color_rows DESC, color) FILTER (color IS NOT NULL) AS top_color
FROM counted
GROUP BY category, size_group, color_group
