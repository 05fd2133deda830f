-- Every rule that matches each record. Bars mark where words start and end.
WITH texts AS (
  SELECT origin, source_id, rule_set,
         translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM (
    SELECT origin, source_id,
           unnest(['category', 'subcategory', 'subcategory', 'color']) AS rule_set,
           unnest([product_name, product_name, description, lower(color)]) AS text
    FROM crawl_records
  )
), hits AS (
  SELECT rule_set, text, place, rule_label
  FROM (SELECT DISTINCT rule_set, text FROM texts) JOIN keyword_rules USING (rule_set)
  WHERE list_bool_or([contains(text, word) FOR word IN string_split(words, '|')])
    AND (rule_set = 'color' OR list_bool_or([
      contains(
        '|' || regexp_replace(text, '[^\p{L}\p{Nd}_]', '|\0|', 'g') || '|',
        '|' || regexp_replace(word, '[ -]', '|\0|', 'g') || '|'
      ) FOR word IN string_split(words, '|')
    ]))
)
SELECT DISTINCT origin, source_id, rule_set, place, rule_label
FROM texts JOIN hits USING (rule_set, text)
