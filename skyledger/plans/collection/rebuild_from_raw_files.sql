-- Every delivered hour with its derived fields.
SELECT response_id, position, city_name, latitude, longitude, "timestamp", date, hour,
       temperature_2m, apparent_temperature, relative_humidity_2m, precipitation, wind_speed_10m,
       wind_gusts_10m, pressure_msl, cloud_cover, weather_code, heat_index,
       temp_deviation_from_daily_mean, is_severe_weather, fetched_at
FROM {with_derived_fields:flatten_hourly}
