-- Stored coordinates that differ from the configured ones, with the haversine distance.
WITH stored AS (
    SELECT city_name, latitude, longitude, count(*) AS row_count,
           min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
    FROM {stored_history} GROUP BY ALL)
SELECT stored.*, listed.city_name IS NOT NULL AS is_listed,
       CASE WHEN abs(stored.latitude) <= 90 AND abs(stored.longitude) <= 180
                 AND abs(listed.latitude) <= 90 AND abs(listed.longitude) <= 180
            THEN round(2 * 6371000 * asin(least(1, sqrt(
                     sin(radians(listed.latitude - stored.latitude) / 2) ^ 2
                     + cos(radians(stored.latitude)) * cos(radians(listed.latitude))
                       * sin(radians(listed.longitude - stored.longitude) / 2) ^ 2))))::BIGINT
       END AS distance_m
FROM stored LEFT JOIN locations AS listed ON listed.city_name = stored.city_name
WHERE stored.latitude IS DISTINCT FROM listed.latitude
   OR stored.longitude IS DISTINCT FROM listed.longitude
