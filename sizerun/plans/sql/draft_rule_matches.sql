-- The draft rules that fit each unclassified listing. Bars mark where words start and end.
WITH hits AS (
  SELECT DISTINCT listing_id, rule_set, rule_id, rule_label
  FROM (
    SELECT *, '|' || regexp_replace(text, '[^\p{L}\p{Nd}_]', '|<\0>|', 'g') || '|' AS marked
    FROM unclassified_texts
  ) JOIN draft_rules USING (rule_set)
  WHERE phrase <> '' AND rule_label IS NOT NULL AND contains(text, lower(phrase))
    AND (rule_set = 'color' OR contains(
      marked, '|' || regexp_replace(lower(phrase), '[^\p{L}\p{Nd}_]', '|<\0>|', 'g') || '|'
    ))
)
SELECT listing_id, rule_set, min(rule_id) AS rule_id, arg_min(rule_label, hits.rule_id) AS rule_label,
       count(*)::INT AS n_rules
FROM hits
GROUP BY listing_id, rule_set
