-- Each record of the feed as JSON, or the line itself if it is malformed.
WITH wrapped AS (
  SELECT *,
         CASE WHEN NOT json_valid(raw_line) THEN NULL
              WHEN json_type(raw_line) = 'OBJECT' THEN [raw_line::JSON]
              WHEN json_type(raw_line) = 'ARRAY' THEN json_extract(raw_line, '$[*]') END AS items
  FROM feed_lines
  WHERE regexp_matches(raw_line, '[^[:space:]]')
), judged AS (
  SELECT *, coalesce(len([item FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0, false) AS is_sound
  FROM wrapped
)
SELECT line_id, file_name, unnest(range(len(items)))::INT AS item_pos, unnest(items) AS record,
       NULL::VARCHAR AS corrupt_record
FROM judged WHERE is_sound
UNION ALL
SELECT line_id, file_name, 0, NULL, raw_line FROM judged WHERE NOT is_sound
