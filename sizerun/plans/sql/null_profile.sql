-- For each key of the feed, the records in which it is null or absent.
SELECT field_name, inferred_type, (SELECT count(*) FROM feed_records) - n_present + n_null AS nulls
FROM feed_schema_inference
