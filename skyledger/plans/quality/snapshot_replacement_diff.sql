-- The hours of each city by whether the old and the new table have them, and with which values.
WITH both_tables AS (
    SELECT *, 'old' AS side FROM {dedupe_latest}
    WHERE "timestamp"::DATE > (SELECT max("timestamp")::DATE - 7 FROM {stored_history})
    UNION ALL BY NAME SELECT *, 'new' AS side FROM {newest_deliveries:snapshot_hours}),
hours AS (
    SELECT city_name, string_agg(side, '+' ORDER BY side) AS sides,
           count(DISTINCT (temperature_2m, apparent_temperature, relative_humidity_2m,
                           precipitation, wind_speed_10m, wind_gusts_10m, pressure_msl,
                           cloud_cover, weather_code)) AS variants
    FROM both_tables GROUP BY city_name, "timestamp")
SELECT city_name, count(*) FILTER (sides = 'new') AS added,
       count(*) FILTER (sides = 'old') AS dropped, count(*) FILTER (variants = 2) AS changed,
       count(*) FILTER (sides = 'new+old' AND variants = 1) AS unchanged,
       dropped = count(*) AS vanishes
FROM hours
GROUP BY city_name
