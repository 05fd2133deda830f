-- Each product with the lowest product that chains of name matches lead to.
WITH RECURSIVE links AS (
  SELECT left_offer_id AS one, right_offer_id AS other FROM product_name_matches
  UNION ALL
  SELECT right_offer_id, left_offer_id FROM product_name_matches
), reachable AS (
  SELECT first_offer_id, first_offer_id AS relative FROM product_master
  UNION
  SELECT first_offer_id, other FROM reachable JOIN links ON one = relative
), placed AS (
  SELECT first_offer_id, min(relative) AS family_id FROM reachable GROUP BY first_offer_id
)
SELECT first_offer_id, family_id, count(*) OVER family AS family_products,
       sum(n_offers) OVER family::BIGINT AS family_offers
FROM placed JOIN product_master USING (first_offer_id)
WINDOW family AS (PARTITION BY family_id)
