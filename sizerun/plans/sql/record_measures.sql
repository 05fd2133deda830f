-- Each record's price, rating and plausible review count as numbers.
WITH numbers AS (
  SELECT origin, source_id,
         TRY_CAST(regexp_extract(
           COLUMNS(['mrp', 'rating', 'review_count']),
           '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
         ) AS DOUBLE) AS "\0"
  FROM crawl_records
)
SELECT origin, source_id,
       coalesce(TRY_CAST(mrp AS FLOAT), sign(mrp) * 'inf'::FLOAT) AS sales_amount,
       coalesce(TRY_CAST(rating AS FLOAT), sign(rating) * 'inf'::FLOAT) AS rating,
       CASE WHEN review_count <= 1000000
            THEN coalesce(TRY_CAST(review_count AS FLOAT), '-inf'::FLOAT) END AS review_count
FROM numbers
