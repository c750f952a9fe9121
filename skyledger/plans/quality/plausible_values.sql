-- The values of the current readings, null where they lie outside their range.
SELECT city_name, "timestamp", variable_name,
       if(reading < low OR reading > high, NULL, reading) AS reading
FROM {single_values:dedupe_latest} LEFT JOIN {rule_bounds} USING (variable_name)
