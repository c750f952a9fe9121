-- One row for each of the nine variables of each input row, nulls included.
SELECT city_name, "timestamp", fetched_at, variable_name, reading
FROM {$input} UNPIVOT INCLUDE NULLS (reading FOR variable_name IN (
    temperature_2m, apparent_temperature, relative_humidity_2m, precipitation, wind_speed_10m,
    wind_gusts_10m, pressure_msl, cloud_cover, weather_code))
