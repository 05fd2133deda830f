WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), words AS (
    SELECT serial, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT serial, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = least(n_words, 5)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY serial) AS n_shingles FROM shingles
), links AS (
    SELECT one.serial, other.serial AS linked
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.serial, other.serial, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))
), reachable AS (
    SELECT serial, doc_id AS reached FROM texts
    UNION
    SELECT linked, reached FROM reachable JOIN links USING (serial)
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM texts
JOIN (SELECT serial, min(reached) AS component_id FROM reachable GROUP BY serial) USING (serial)
LEFT JOIN (SELECT DISTINCT serial, n_shingles FROM sized) USING (serial)
