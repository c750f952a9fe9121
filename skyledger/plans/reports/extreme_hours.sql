-- The current readings that are severe, very gusty or very wet.
SELECT city_name, "timestamp", temperature_2m, apparent_temperature, wind_gusts_10m, precipitation,
       weather_code, heat_index, is_severe_weather
FROM {with_indicators:dedupe_latest}
WHERE weather_code BETWEEN 65 AND 99 OR wind_gusts_10m > 50 OR precipitation > 5
