-- What became of each variable's elements in the flattened rows.
WITH delivered AS (
    SELECT name AS variable_name, text,
           if(name = 'weather_code', whole IS NOT NULL, number IS NOT NULL) AS readable
    FROM {elements:api_calls} SEMI JOIN {flatten_hourly} USING (response_id))
SELECT variable_name, (SELECT count(*) FROM {flatten_hourly}) AS total_rows,
       count(*) FILTER (readable) AS kept,
       (SELECT count(*) FROM {flatten_hourly}) - count(readable) AS absent,
       count(readable) - count(text) AS source_null,
       count(text) FILTER (NOT readable) AS unreadable
FROM {variables} LEFT JOIN delivered USING (variable_name)
GROUP BY variable_name
