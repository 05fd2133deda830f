-- The first twenty rows of the star.
SELECT * FROM star_csv_join ORDER BY sales_id LIMIT 20
