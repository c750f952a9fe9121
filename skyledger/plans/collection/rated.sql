-- The input's responses with their status and the length of their time array.
WITH shapes AS (
    SELECT response_id, bool_and(is_array) AS all_arrays, count(DISTINCT length) > 1 AS ragged,
           max(length) FILTER (name = 'time') AS hours
    FROM {series:$input} GROUP BY ALL),
hourly AS (
    SELECT response_id, nullif(json_type(content), 'NULL') AS hourly_type
    FROM {body_members:$input} WHERE name = 'hourly'),
unreadable AS (
    SELECT response_id, bool_or(instant IS NULL) AS has_bad_time
    FROM {elements:$input} WHERE name = 'time' GROUP BY ALL)
SELECT calls.*,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'request_failed'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json'
            WHEN json_type(body) <> 'OBJECT' OR hourly_type <> 'OBJECT' OR NOT all_arrays
                THEN 'bad_shape'
            WHEN hourly_type IS NULL THEN 'missing_hourly'
            WHEN coalesce(hours, 0) = 0 THEN 'empty_time'
            WHEN ragged THEN 'ragged_arrays'
            WHEN has_bad_time THEN 'bad_timestamp'
            ELSE 'ok' END AS status,
       if(status IN ('ragged_arrays', 'bad_timestamp', 'ok'), hours, 0)::INT AS records
FROM {$input} AS calls
LEFT JOIN hourly USING (response_id)
LEFT JOIN shapes USING (response_id)
LEFT JOIN unreadable USING (response_id)
