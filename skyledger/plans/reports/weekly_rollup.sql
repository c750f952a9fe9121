-- Totals of the hourly values at four levels.
WITH exact AS (
    SELECT city_name, date_trunc('week', "timestamp")::DATE AS week_start, weather_code,
           temperature_2m::DECIMAL(28, 6) AS warmth, precipitation::DECIMAL(28, 6) AS rain
    FROM {plausible_readings})
SELECT ['city_week', 'city', 'week', 'all'][grouping(city_name, week_start) + 1] AS level,
       city_name, week_start, count(*) AS readings, count(DISTINCT city_name) AS cities,
       count(*) FILTER (weather_code BETWEEN 65 AND 99) AS severe_weather_hours,
       round(avg(warmth)::DECIMAL(32, 10), 1)::DOUBLE AS avg_temp_c,
       round(min(warmth), 1)::DOUBLE AS min_temp_c, round(max(warmth), 1)::DOUBLE AS max_temp_c,
       round(sum(rain), 2)::DOUBLE AS total_precipitation_mm
FROM exact
GROUP BY CUBE (city_name, week_start) HAVING count(*) > 0
