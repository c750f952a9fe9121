-- Successive timestamps of a city that are more than an hour apart.
WITH pairs AS (
    SELECT city_name, lag("timestamp") OVER (PARTITION BY city_name ORDER BY "timestamp")
               AS last_before,
           "timestamp" AS first_after
    FROM {stored_history})
SELECT *, (epoch_us(first_after) - epoch_us(last_before) - 1) // 3600000000 AS missing_hours
FROM pairs
WHERE first_after > last_before + INTERVAL 1 HOUR
