-- Each hour with a severe row, beside the code of its current reading.
WITH raised AS (
    SELECT city_name, "timestamp", min(fetched_at) AS first_reported_at,
           max(weather_code) AS max_severe_code
    FROM {stored_history} WHERE weather_code BETWEEN 65 AND 99 GROUP BY ALL)
SELECT raised.*, weather_code AS current_code,
       (weather_code BETWEEN 65 AND 99) IS NOT true AS withdrawn
FROM raised JOIN {dedupe_latest} USING (city_name, "timestamp")
