-- The top-level members of the input's bodies. Of repeated keys the last counts.
WITH documents AS (SELECT response_id, if(json_valid(body), body, NULL) AS document FROM {$input}),
members AS (
    SELECT response_id, unnest(json_keys(document)) AS name,
           unnest(json_extract(document, '$.*')) AS content,
           generate_subscripts(json_keys(document), 1) AS place
    FROM documents)
SELECT response_id, name, arg_max(content, place) AS content FROM members GROUP BY ALL
