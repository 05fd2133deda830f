-- The pairs of one brand's products that share four fifths of their words.
WITH named AS (
  SELECT first_offer_id, brand_name, list_distinct(string_split(name_key, ' ')) AS words
  FROM product_master
)
SELECT a.first_offer_id AS left_offer_id, b.first_offer_id AS right_offer_id, a.brand_name,
       len(list_intersect(a.words, b.words))::INT AS shared_words,
       len(list_distinct(a.words || b.words))::INT AS all_words,
       shared_words / all_words AS similarity
FROM named a JOIN named b ON a.brand_name = b.brand_name AND a.first_offer_id < b.first_offer_id
WHERE 5 * shared_words >= 4 * all_words
