-- The expected result of queries.suffix_array_dedup, for DuckDB. Strings are compared by MD5.
WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes
    FROM documents
),
strings AS (
    SELECT doc_id, place, md5_number(bytes[place + 1:place + 200]) AS digest
    FROM (SELECT doc_id, bytes, unnest(range(n_bytes - 199)) AS place FROM texts)
),
repeated AS (
    SELECT doc_id, place
    FROM strings
    QUALIFY count(*) OVER (PARTITION BY digest) > 1
),
-- What stays lies between the end of one repeated string and the next start, or the text's end.
gaps AS (
    SELECT
        doc_id,
        lag(place + 200, 1, 0) OVER (PARTITION BY doc_id ORDER BY place) AS since,
        place AS until
    FROM (FROM repeated UNION ALL SELECT doc_id, n_bytes FROM texts)
)
SELECT
    doc_id,
    n_bytes,
    (n_bytes - sum(until - since))::BIGINT AS n_removed,
    count(*) FILTER (until < n_bytes) AS n_spans,
    sha256(unhex(string_agg(hex(bytes[since + 1:until]), '' ORDER BY since))) AS kept_sha256
FROM gaps
JOIN texts USING (doc_id)
WHERE since < until OR since = 0
GROUP BY doc_id, n_bytes
