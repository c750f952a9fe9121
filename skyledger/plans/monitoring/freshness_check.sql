-- The age of each location's last load, and of the table's, on 2025-01-14 at 07:30.
WITH latest AS (
    SELECT city_name, max(fetched_at) AS last_fetched_at, max("timestamp") AS last_timestamp,
           (epoch_us(TIMESTAMP '2025-01-14 07:30:00') - epoch_us(last_fetched_at)) / 3.6e9
               AS age_hours
    FROM {stored_history} GROUP BY city_name)
SELECT city_name, last_fetched_at, last_timestamp, age_hours,
       coalesce(age_hours > 25, true) AS is_stale,
       (SELECT coalesce(min(every_city.age_hours) > 25, true) FROM latest AS every_city)
           AS table_stale
FROM locations LEFT JOIN latest USING (city_name)
