-- Runs of six or more equal values at most an hour apart.
WITH steps AS (
    SELECT *, (reading = lag(reading) OVER series
               AND "timestamp" <= lag("timestamp") OVER series + INTERVAL 1 HOUR) AS continues
    FROM {single_values:dedupe_latest}
    WHERE variable_name IN ('temperature_2m', 'wind_speed_10m', 'pressure_msl')
    WINDOW series AS (PARTITION BY city_name, variable_name ORDER BY "timestamp")),
runs AS (
    SELECT *, sum(if(continues, 0, 1))
                  OVER (PARTITION BY city_name, variable_name ORDER BY "timestamp") AS run
    FROM steps)
SELECT city_name, variable_name, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp, count(*) AS readings, max(reading) AS stuck_value
FROM runs
GROUP BY city_name, variable_name, run HAVING count(*) >= 6
