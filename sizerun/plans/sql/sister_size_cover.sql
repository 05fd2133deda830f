-- The sold-out bra sizes that have a sister size in stock in the same offer.
WITH sizes AS (
  SELECT offer_id, retailer, size_group, band, cup, max(is_available) AS in_stock,
         ' AAA AA A B C D DD DDD G H I J K , DDD DDDD H , D DD E F FF G GG H HH J JJ K KK , D E F G '
           AS ladders
  FROM band_cup_rows
  WHERE listing_id IN (SELECT listing_id FROM current_size_rows)
  GROUP BY ALL
), judged AS (
  SELECT *, EXISTS (
    SELECT 1 FROM sizes sister
    WHERE sister.offer_id = own.offer_id AND sister.in_stock = 1 AND CASE sister.band - own.band
      WHEN 2 THEN contains(own.ladders, ' ' || sister.cup || ' ' || own.cup || ' ')
      WHEN -2 THEN contains(own.ladders, ' ' || own.cup || ' ' || sister.cup || ' ')
    END
  ) AS covered
  FROM sizes own
  WHERE in_stock = 0
)
SELECT retailer, size_group, count(*) AS sold_out_sizes, count(*) FILTER (covered) AS covered_sizes,
       covered_sizes / sold_out_sizes AS cover_rate,
       count(*) FILTER (NOT contains(ladders, ' ' || cup || ' ')) AS unplaced_sizes
FROM judged
GROUP BY retailer, size_group
