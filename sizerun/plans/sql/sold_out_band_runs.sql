-- The stretches of neighbouring bands that are sold out in one cup of one offer.
WITH bands AS (
  SELECT offer_id, cup, band, max(is_available) AS in_stock
  FROM band_cup_rows
  WHERE listing_id IN (SELECT listing_id FROM current_size_rows)
  GROUP BY ALL
), islands AS (
  SELECT *,
         row_number() OVER (PARTITION BY offer_id, cup ORDER BY band)
           - row_number() OVER (PARTITION BY offer_id, cup, in_stock ORDER BY band) AS island,
         min(band) FILTER (in_stock = 1) OVER (PARTITION BY offer_id, cup) AS lowest_stocked,
         max(band) FILTER (in_stock = 1) OVER (PARTITION BY offer_id, cup) AS highest_stocked
  FROM bands
)
SELECT offer_id, cup, min(band) AS first_band, max(band) AS last_band, count(*)::INT AS n_bands,
       coalesce(bool_and(band BETWEEN lowest_stocked AND highest_stocked), false) AS is_hole
FROM islands
WHERE in_stock = 0
GROUP BY offer_id, cup, island
