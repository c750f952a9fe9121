-- One row for each stretch of an hour's fetches with the same nine values.
WITH fetches AS (
    SELECT city_name, "timestamp", fetched_at,
           struct_pack(temperature_2m, apparent_temperature, relative_humidity_2m, precipitation,
                       wind_speed_10m, wind_gusts_10m, pressure_msl, cloud_cover,
                       weather_code) AS nine
    FROM {distinct_fetches}),
changes AS (
    SELECT *, nine IS DISTINCT FROM lag(nine) OVER in_order AS opens
    FROM fetches WINDOW in_order AS (PARTITION BY city_name, "timestamp" ORDER BY fetched_at)),
numbered AS (
    SELECT *, sum(opens::INT) OVER in_order AS version
    FROM changes WINDOW in_order AS (PARTITION BY city_name, "timestamp" ORDER BY fetched_at)),
versions AS (
    SELECT city_name, "timestamp", version, nine, min(fetched_at) AS valid_from, count(*) AS fetches
    FROM numbered GROUP BY ALL)
SELECT city_name, "timestamp", version::INT AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY city_name, "timestamp" ORDER BY version) AS valid_to,
       fetches, nine.*
FROM versions
