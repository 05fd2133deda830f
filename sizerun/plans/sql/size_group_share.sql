-- Each size group's share of all size rows.
SELECT size_group, n_rows, ((20000 * n_rows + total) // (2 * total)) / 100 AS share_pct
FROM (
  SELECT size_group, count(*) AS n_rows, sum(count(*)) OVER () AS total
  FROM listed_size_rows
  GROUP BY size_group
)
