-- The stored rows that break a rule, with the rules that they break.
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {stored_history}),
checked AS (
    UNPIVOT numbered
    ON COLUMNS(* EXCLUDE (row_id, city_name, latitude, longitude, "timestamp", fetched_at))
    INTO NAME variable_name VALUE reading)
SELECT city_name, "timestamp", fetched_at,
       string_agg(variable_name, ',' ORDER BY variable_name) AS broken_rules
FROM checked JOIN {rule_bounds} USING (variable_name)
WHERE NOT isnan(reading) AND reading NOT BETWEEN low AND high
GROUP BY row_id, city_name, "timestamp", fetched_at
