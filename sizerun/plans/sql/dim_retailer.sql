-- The retailer dimension.
SELECT retailer, retailer_id FROM star_csv_join
