-- The raw tokens of both size lists.
WITH lists AS (
  SELECT listing_id, unnest(['total_sizes', 'available_size']) AS list_name,
         string_split_regex(unnest([total_sizes, available_size]), ',[[:space:]]*') AS tokens
  FROM listings
)
SELECT listing_id, list_name, unnest(range(len(tokens)))::INT AS size_pos, unnest(tokens) AS raw_token
FROM lists
