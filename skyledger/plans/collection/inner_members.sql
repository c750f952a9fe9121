-- The members of the objects that are top-level members of the input's bodies.
WITH members AS (
    SELECT response_id, name AS parent, unnest(json_keys(content)) AS key,
           unnest(json_extract(content, '$.*')) AS member,
           generate_subscripts(json_keys(content), 1) AS place
    FROM {body_members:$input})
SELECT response_id, parent, key AS name, arg_max(member, place) AS content
FROM members GROUP BY ALL
