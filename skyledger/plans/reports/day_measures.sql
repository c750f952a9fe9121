-- The ten daily measures of the input's readings, in decimal arithmetic.
WITH exact AS (
    SELECT city_name, date, is_severe_weather, temperature_2m::DECIMAL(28, 6) AS warmth,
           relative_humidity_2m::DECIMAL(28, 6) AS humidity, precipitation::DECIMAL(28, 6) AS rain,
           wind_speed_10m::DECIMAL(28, 6) AS wind, wind_gusts_10m::DECIMAL(28, 6) AS gust,
           heat_index::DECIMAL(28, 6) AS felt
    FROM {with_indicators:$input})
SELECT city_name, date,
       round(avg(warmth)::DECIMAL(32, 10), 1)::DOUBLE AS avg_temp_c,
       round(min(warmth), 1)::DOUBLE AS min_temp_c,
       round(max(warmth), 1)::DOUBLE AS max_temp_c,
       round(max(warmth) - min(warmth), 1)::DOUBLE AS temp_range_c,
       round(avg(humidity)::DECIMAL(32, 10), 1)::DOUBLE AS avg_humidity_pct,
       round(sum(rain), 2)::DOUBLE AS total_precipitation_mm,
       round(avg(wind)::DECIMAL(32, 10), 1)::DOUBLE AS avg_wind_speed_kmh,
       round(max(gust), 1)::DOUBLE AS max_wind_gust_kmh,
       count(*) FILTER (is_severe_weather) AS severe_weather_hours,
       round(avg(felt)::DECIMAL(32, 10), 1)::DOUBLE AS avg_heat_index
FROM exact
GROUP BY ALL
