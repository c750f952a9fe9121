-- Each location with the settings of the daily job.
SELECT city_name, latitude, longitude,
       'temperature_2m,relative_humidity_2m,apparent_temperature,precipitation,wind_speed_10m,'
       || 'wind_gusts_10m,pressure_msl,cloud_cover,weather_code' AS hourly,
       7 AS past_days, 0 AS forecast_days, 'auto' AS timezone
FROM locations
