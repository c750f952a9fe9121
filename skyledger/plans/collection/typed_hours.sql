-- One row per array position of the input's usable responses for listed cities.
SELECT response_id, position, city_name, latitude, longitude,
       max(instant) FILTER (name = 'time') AS "timestamp",
       max(number) FILTER (name = 'temperature_2m') AS temperature_2m,
       max(number) FILTER (name = 'apparent_temperature') AS apparent_temperature,
       max(number) FILTER (name = 'relative_humidity_2m') AS relative_humidity_2m,
       max(number) FILTER (name = 'precipitation') AS precipitation,
       max(number) FILTER (name = 'wind_speed_10m') AS wind_speed_10m,
       max(number) FILTER (name = 'wind_gusts_10m') AS wind_gusts_10m,
       max(number) FILTER (name = 'pressure_msl') AS pressure_msl,
       max(number) FILTER (name = 'cloud_cover') AS cloud_cover,
       max(whole) FILTER (name = 'weather_code') AS weather_code,
       fetched_at
FROM {rated:$input} JOIN locations USING (city_name) JOIN {elements:$input} USING (response_id)
WHERE status = 'ok'
GROUP BY ALL
