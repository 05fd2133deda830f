-- The versions of each offer's name, list price and size range.
WITH marked AS (
  SELECT *, (product_name, mrp, total_sizes) IS DISTINCT FROM lag((product_name, mrp, total_sizes))
              OVER (PARTITION BY offer_id ORDER BY scraped_at) AS starts
  FROM offer_sightings
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY offer_id ORDER BY scraped_at)::INT AS version_no
  FROM marked
)
SELECT offer_id, version_no, product_name, mrp, total_sizes, min(scraped_at) AS valid_from,
       lead(min(scraped_at)) OVER (PARTITION BY offer_id ORDER BY version_no) AS valid_to,
       count(*) AS n_sightings
FROM numbered
GROUP BY offer_id, version_no, product_name, mrp, total_sizes
