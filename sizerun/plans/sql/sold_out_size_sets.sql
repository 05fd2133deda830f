-- The sets of up to four Extra Large sizes that are often sold out together.
WITH RECURSIVE bra_rows AS (
  SELECT * FROM current_size_rows WHERE category = 'Bras' AND size_group = 'Extra Large'
), items AS (
  SELECT DISTINCT offer_id, upper(size) AS item FROM bra_rows WHERE is_available = 0
), subsets AS (
  SELECT offer_id, item AS sizes, item AS last_item, 1 AS n_sizes FROM items
  UNION ALL
  SELECT s.offer_id, sizes || ',' || item, item, n_sizes + 1
  FROM subsets s JOIN items i ON s.offer_id = i.offer_id AND item > last_item
  WHERE n_sizes < 4
)
SELECT sizes, n_sizes, count(*) AS n_baskets,
       count(*) / (SELECT count(DISTINCT offer_id) FROM bra_rows) AS support
FROM subsets
GROUP BY sizes, n_sizes
HAVING count(*) >= 3 AND 20 * count(*) >= (SELECT count(DISTINCT offer_id) FROM bra_rows)
