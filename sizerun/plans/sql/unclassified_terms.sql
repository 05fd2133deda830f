-- The fifty commonest words of unclassified names and colours.
WITH terms AS (
  SELECT listing_id, retailer, rule_set, unnest(regexp_extract_all(text, '\p{L}+')) AS term
  FROM unclassified_texts JOIN listing_dedup USING (listing_id)
  WHERE rule_set <> 'subcategory'
)
SELECT rule_set, term, count(DISTINCT listing_id) AS n_listings, count(DISTINCT retailer) AS n_retailers,
       row_number() OVER (PARTITION BY rule_set ORDER BY n_listings DESC, term)::INT AS term_rank
FROM terms
WHERE length(term) >= 3
GROUP BY rule_set, term
QUALIFY term_rank <= 50
