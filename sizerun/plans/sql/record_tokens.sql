-- Every offered token of every record: cleaned, taken apart and classified.
WITH cut AS (
  SELECT origin, source_id,
         string_split_regex(total_sizes, ',[[:space:]]*') AS offered,
         string_split_regex(available_size, ',[[:space:]]*') AS stocked
  FROM crawl_records
), tokens AS (
  SELECT origin, source_id, stocked,
         unnest(offered) AS raw_token, unnest(range(len(offered)))::INT AS size_pos
  FROM cut
), parsed AS (
  SELECT origin, source_id, size_pos, raw_token,
         regexp_replace(regexp_replace(raw_token, '\([^)]*\)', '', 'g'), '[^A-Za-z0-9]', '', 'g') AS size,
         TRY_CAST(regexp_extract(size, '\d+') AS INT) AS size_number,
         regexp_extract(size, '[A-Za-z]+$') AS size_letter,
         coalesce(list_contains(stocked, size), false)::INT AS is_available
  FROM tokens
)
SELECT *,
       CASE WHEN regexp_full_match(size, '[A-Za-z]+|[6-9]+') THEN 'Not Bra'
            WHEN size_number BETWEEN 30 AND 32 THEN 'Small'
            WHEN size_number BETWEEN 34 AND 36 THEN 'Medium'
            WHEN size_number BETWEEN 38 AND 40 THEN 'Large'
            WHEN size_number BETWEEN 42 AND 46 THEN 'Extra Large'
            WHEN size IN ('1', '2', '3', '4', '5') THEN 'Small'
            WHEN size IN ('10', '11', '12', '13', '14') THEN 'Medium'
            WHEN size = '48H' OR regexp_full_match(
              lower(size), '[2-4][0-6]plus|[123]x(apparel|plus)?|womens?x(large)?\d+'
            ) THEN 'Extra Large'
            ELSE 'Unknown' END AS size_group
FROM parsed
