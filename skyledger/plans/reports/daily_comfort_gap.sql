-- Heat index minus temperature over each city-day's muggy readings.
WITH muggy AS (
    SELECT *, heat_index::DECIMAL(28, 6) - temperature_2m::DECIMAL(28, 6) AS gap
    FROM {with_indicators:plausible_readings}
    WHERE temperature_2m >= 27 AND relative_humidity_2m >= 40)
SELECT city_name, date, count(*) AS muggy_hours,
       round(avg(gap)::DECIMAL(32, 10), 2)::DOUBLE AS avg_gap_c,
       round(max(gap), 2)::DOUBLE AS max_gap_c, max(heat_index) AS peak_heat_index,
       first("timestamp" ORDER BY heat_index DESC, "timestamp") AS peak_timestamp
FROM muggy
GROUP BY ALL
