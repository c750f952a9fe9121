-- The deviations from the daily mean by city and hour of the day.
WITH deviations AS (
    SELECT city_name, hour, temp_deviation_from_daily_mean AS deviation
    FROM {with_derived_fields:plausible_readings} WHERE temperature_2m IS NOT NULL)
SELECT city_name, hour, count(*) AS readings,
       round(avg(deviation::DECIMAL(28, 6))::DECIMAL(32, 10), 2)::DOUBLE AS avg_deviation_c,
       min(deviation) AS min_deviation_c, max(deviation) AS max_deviation_c,
       stddev_samp(deviation) AS stddev_deviation_c
FROM deviations
GROUP BY ALL
