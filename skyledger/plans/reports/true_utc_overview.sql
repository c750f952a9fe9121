-- All cities by the real hour of their readings.
WITH stated AS (
    SELECT response_id, try_cast(content AS BIGINT) AS seconds FROM {body_members:api_calls}
    WHERE name = 'utc_offset_seconds' AND json_type(content) IN ('BIGINT', 'UBIGINT')),
offsets AS (
    SELECT city_name, arg_max(seconds, (fetched_at, response_id)) AS shift
    FROM {rated:api_calls} JOIN stated USING (response_id)
    WHERE status = 'ok' AND seconds BETWEEN -86400 AND 86400 GROUP BY city_name)
SELECT date_trunc('hour', "timestamp" - to_seconds(shift)) AS utc_hour,
       count(DISTINCT city_name) AS cities,
       count(DISTINCT city_name) FILTER (weather_code BETWEEN 65 AND 99) AS severe_cities,
       min(temperature_2m) AS min_temp_c, max(temperature_2m) AS max_temp_c,
       max(wind_gusts_10m) AS max_wind_gust_kmh
FROM {plausible_readings} JOIN offsets USING (city_name)
GROUP BY ALL
