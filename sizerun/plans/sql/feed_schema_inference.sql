-- Every key of the feed with its type and counts.
WITH entries AS (
  SELECT file_name, e.key AS field_name,
         CASE WHEN e.type IN ('BIGINT', 'UBIGINT')
              THEN if(TRY_CAST(e.value AS BIGINT) IS NULL, 'double', 'long')
              ELSE CASE e.type WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string'
                               WHEN 'OBJECT' THEN 'struct' ELSE lower(e.type) END END AS kind
  FROM feed_records, json_each(coalesce(record, '{"_corrupt_record": ""}')) e
)
SELECT field_name,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('long', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) AS n_present, count(*) - count(kind) AS n_null, count(DISTINCT file_name) AS n_files
FROM entries
GROUP BY field_name
