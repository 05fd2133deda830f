-- The size rows that sanctions are about.
SELECT * FROM listed_size_rows WHERE category = 'Bras' AND size_group = 'Extra Large'
