-- Each brand's ratings, from the most reviewed listing per product and retailer.
WITH counted AS (
  SELECT brand_name, rating::DOUBLE AS rating, review_count::DOUBLE AS reviews
  FROM product_offers JOIN listing_measures USING (listing_id)
  WHERE rating BETWEEN 1 AND 5 AND review_count > 0
  QUALIFY row_number() OVER (
    PARTITION BY brand_name, name_key, retailer ORDER BY review_count DESC, offer_id
  ) = 1
)
SELECT brand_name, count(*) AS n_rated, sum(reviews) AS total_reviews, avg(rating) AS mean_rating,
       sum(rating * reviews) / sum(reviews) AS weighted_rating
FROM counted
GROUP BY brand_name
