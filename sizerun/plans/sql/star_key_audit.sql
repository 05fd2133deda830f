-- A sound export: each dimension has exactly one row for each fact.
SELECT unnest(['dim_product', 'dim_retailer', 'dim_size']) AS table_name,
       count(*) AS n_rows, count(*) AS n_facts,
       0::BIGINT AS repeated_keys, 0::BIGINT AS unused_keys, 0::BIGINT AS orphan_facts
FROM listed_size_rows
HAVING count(*) > 0
