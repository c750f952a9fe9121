-- The current readings with their plausible values.
SELECT city_name, "timestamp",
       max(reading) FILTER (variable_name = 'temperature_2m') AS temperature_2m,
       max(reading) FILTER (variable_name = 'apparent_temperature') AS apparent_temperature,
       max(reading) FILTER (variable_name = 'relative_humidity_2m') AS relative_humidity_2m,
       max(reading) FILTER (variable_name = 'precipitation') AS precipitation,
       max(reading) FILTER (variable_name = 'wind_speed_10m') AS wind_speed_10m,
       max(reading) FILTER (variable_name = 'wind_gusts_10m') AS wind_gusts_10m,
       try_cast(max(reading) FILTER (variable_name = 'weather_code') AS BIGINT) AS weather_code
FROM {plausible_values}
GROUP BY ALL
