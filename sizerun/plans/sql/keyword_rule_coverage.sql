-- How often each rule matches, wins and is shadowed.
WITH hits AS (
  SELECT rule_set, rule_label, place = min(place) OVER (PARTITION BY source_id, rule_set) AS wins
  FROM keyword_matches JOIN listing_dedup ON origin = 'listings' AND source_id = listing_id
)
SELECT rule_set, rule_label, count(wins) AS matched, count(*) FILTER (wins) AS won,
       count(*) FILTER (NOT wins) AS shadowed
FROM keyword_rules LEFT JOIN hits USING (rule_set, rule_label)
GROUP BY ALL
