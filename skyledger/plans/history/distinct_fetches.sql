-- One row per city, hour and fetch: the greatest, after non-finite measures became null.
WITH finite AS (
    SELECT * REPLACE (
        if(isfinite(temperature_2m), temperature_2m, NULL) AS temperature_2m,
        if(isfinite(apparent_temperature), apparent_temperature, NULL) AS apparent_temperature,
        if(isfinite(relative_humidity_2m), relative_humidity_2m, NULL) AS relative_humidity_2m,
        if(isfinite(precipitation), precipitation, NULL) AS precipitation,
        if(isfinite(wind_speed_10m), wind_speed_10m, NULL) AS wind_speed_10m,
        if(isfinite(wind_gusts_10m), wind_gusts_10m, NULL) AS wind_gusts_10m,
        if(isfinite(pressure_msl), pressure_msl, NULL) AS pressure_msl,
        if(isfinite(cloud_cover), cloud_cover, NULL) AS cloud_cover)
    FROM {stored_history})
SELECT * FROM finite
QUALIFY row_number() OVER (
    PARTITION BY city_name, "timestamp", fetched_at
    ORDER BY latitude DESC, longitude DESC, temperature_2m DESC NULLS LAST,
             apparent_temperature DESC NULLS LAST, relative_humidity_2m DESC NULLS LAST,
             precipitation DESC NULLS LAST, wind_speed_10m DESC NULLS LAST,
             wind_gusts_10m DESC NULLS LAST, pressure_msl DESC NULLS LAST,
             cloud_cover DESC NULLS LAST, weather_code DESC NULLS LAST) = 1
