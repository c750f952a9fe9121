-- The non-null time and variable members of the input's hourly objects.
SELECT response_id, name, content, json_type(content) = 'ARRAY' AS is_array,
       json_array_length(content)::BIGINT AS length
FROM {inner_members:$input}
WHERE parent = 'hourly' AND json_type(content) <> 'NULL'
  AND (name = 'time' OR name IN (SELECT variable_name FROM {variables}))
