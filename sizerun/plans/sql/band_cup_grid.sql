-- Supply for every band with every cup.
WITH grid AS (
  SELECT cup, unnest((SELECT list(DISTINCT band) FROM band_cup_rows)) AS band
  FROM (SELECT DISTINCT cup FROM band_cup_rows)
)
SELECT band, cup, count(size) AS n_rows, count(DISTINCT brand_name) AS n_brands,
       avg(is_available) AS in_stock_rate,
       count(size) / sum(count(size)) OVER (PARTITION BY band) AS band_share
FROM grid LEFT JOIN band_cup_rows USING (band, cup)
GROUP BY band, cup
