-- Each subcategory's share of the bra size rows.
SELECT subcategory, n_rows, ((20000 * n_rows + total) // (2 * total)) / 100 AS share_pct
FROM (
  SELECT subcategory, count(*) AS n_rows, sum(count(*)) OVER () AS total
  FROM listed_size_rows
  WHERE category = 'Bras'
  GROUP BY subcategory
)
