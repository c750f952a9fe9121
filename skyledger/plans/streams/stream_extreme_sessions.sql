-- All extreme rows, superseded or not, grouped where they are at most three hours apart.
WITH finite AS (
    SELECT city_name, "timestamp", weather_code,
           if(isfinite(wind_gusts_10m), wind_gusts_10m, NULL) AS gust,
           if(isfinite(precipitation), precipitation, NULL) AS rain
    FROM {stored_history}),
hours AS (
    SELECT city_name, "timestamp", max(gust) AS gust, max(rain) AS rain,
           "timestamp" - INTERVAL 3 HOUR
               <= lag("timestamp") OVER (PARTITION BY city_name ORDER BY "timestamp") AS continues
    FROM finite WHERE weather_code BETWEEN 65 AND 99 OR gust > 50 OR rain > 5
    GROUP BY city_name, "timestamp"),
incidents AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY city_name ORDER BY "timestamp") AS number
    FROM hours)
SELECT city_name, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(*) AS extreme_hours, max(gust) AS max_wind_gust_kmh, max(rain) AS max_precipitation_mm
FROM incidents
GROUP BY city_name, number
