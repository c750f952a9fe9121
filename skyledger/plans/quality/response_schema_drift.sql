-- Absent and unknown variables and unexpected units, per date.
WITH usable AS (SELECT * FROM {rated:api_calls} WHERE status = 'ok'),
expected AS (
    SELECT response_id, unnest((SELECT list(variable_name) FROM {variables})) AS name FROM usable),
findings AS (
    SELECT response_id, name, 'absent' AS finding
    FROM expected ANTI JOIN {series:api_calls} USING (response_id, name)
    UNION ALL
    SELECT response_id, name, 'unknown'
    FROM {inner_members:api_calls} ANTI JOIN {variables} ON name = variable_name
    WHERE parent = 'hourly' AND name <> 'time'
    UNION ALL
    SELECT response_id, name, 'unit'
    FROM {inner_members:api_calls} JOIN {variables} ON name = variable_name
    WHERE parent = 'hourly_units' AND json_type(content) = 'VARCHAR' AND (content ->> '$') <> unit)
SELECT fetched_at::DATE AS date, name AS variable_name, finding,
       count(DISTINCT response_id) AS responses, count(DISTINCT city_name) AS cities,
       min(fetched_at) AS first_seen_at
FROM usable JOIN findings USING (response_id)
GROUP BY ALL
