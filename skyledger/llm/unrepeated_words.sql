-- The expected result of queries.substring_dedup, for DuckDB. Windows are compared as text.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(range(n_words)) AS place, unnest(words) AS word
    FROM texts
),
passages AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY place + 50 <= n_words
),
repeated AS (
    SELECT doc_id, place, true AS is_repeated
    FROM passages
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
),
judged AS (
    SELECT doc_id, place, word, count(is_repeated) OVER behind > 0 AS is_removed
    FROM words
    LEFT JOIN repeated USING (doc_id, place)
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM texts
LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
