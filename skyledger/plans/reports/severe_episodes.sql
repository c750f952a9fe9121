-- Runs of severe readings at most an hour apart.
WITH steps AS (
    SELECT *, (lag(is_severe_weather) OVER series
               AND "timestamp" <= lag("timestamp") OVER series + INTERVAL 1 HOUR) AS continues
    FROM {with_indicators:plausible_readings}
    WINDOW series AS (PARTITION BY city_name ORDER BY "timestamp")),
episodes AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY city_name ORDER BY "timestamp") AS episode
    FROM steps WHERE is_severe_weather)
SELECT city_name, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(*) AS severe_hours, max(weather_code) AS max_weather_code,
       sum(precipitation) AS total_precipitation_mm, max(wind_gusts_10m) AS max_wind_gust_kmh
FROM episodes
GROUP BY city_name, episode
