-- Each listing's availability with both size lists cleaned alike.
WITH cleaned AS (
  SELECT listing_id,
         list_transform(
           string_split(coalesce(COLUMNS(['total_sizes', 'available_size']), ''), ','),
           lambda token: upper(regexp_replace(regexp_replace(token, '\([^)]*\)', '', 'g'), '[^A-Za-z0-9]', '', 'g'))
         ) AS "\0"
  FROM listings
  WHERE total_sizes IS NOT NULL
), sets AS (
  SELECT listing_id,
         list_filter(total_sizes, lambda size, place: size <> '' AND list_position(total_sizes, size) = place) AS offered,
         list_filter(list_distinct(available_size), lambda size: size <> '') AS stocked
  FROM cleaned
)
SELECT listing_id,
       len(offered)::INT AS offered_sizes,
       len(list_intersect(offered, stocked))::INT AS in_stock_sizes,
       len(stocked)::INT - in_stock_sizes AS stray_sizes,
       coalesce(array_to_string(list_filter(offered, lambda size: NOT list_contains(stocked, size)), ','), '') AS sold_out,
       ((200 * in_stock_sizes + offered_sizes) // nullif(2 * offered_sizes, 0)) / 100 AS corrected_ratio,
       CASE WHEN corrected_ratio < 0.3 THEN 'Sanction'
            WHEN corrected_ratio < 0.5 THEN 'Warning'
            WHEN corrected_ratio >= 0.5 THEN 'OK' END AS corrected_status
FROM sets
