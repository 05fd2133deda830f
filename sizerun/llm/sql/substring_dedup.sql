WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT serial, place, string_agg(word, ' ') OVER ahead AS spelled
    FROM words
    WINDOW ahead AS (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
), removed AS (
    SELECT DISTINCT serial, unnest(range(place, place + 35)) AS place
    FROM (SELECT serial, place FROM windows QUALIFY count(*) OVER (PARTITION BY spelled) > 1)
), rest AS (
    SELECT serial, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM words ANTI JOIN removed USING (serial, place)
    GROUP BY serial
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN rest USING (serial)
