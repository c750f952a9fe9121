-- The stored values outside each rule's range.
SELECT variable_name, count(reading) AS checked,
       count(*) FILTER (reading < low) AS below, count(*) FILTER (reading > high) AS above,
       count(DISTINCT city_name) FILTER (reading < low OR reading > high) AS cities,
       min(reading) AS lowest, max(reading) AS highest
FROM {rule_bounds}
LEFT JOIN (FROM {single_values:stored_history} WHERE NOT isnan(reading)) USING (variable_name)
GROUP BY variable_name
