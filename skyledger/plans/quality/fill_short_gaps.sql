-- The clock hours between close values. The line is evaluated and rounded in integers.
WITH known AS (
    SELECT city_name, variable_name, epoch_us("timestamp") AS t1,
           (reading::DECIMAL(28, 6) * 1000000)::HUGEINT AS v1
    FROM {plausible_values}
    WHERE reading IS NOT NULL
      AND variable_name IN ('temperature_2m', 'relative_humidity_2m', 'pressure_msl')),
pairs AS (
    SELECT *, lag(t1) OVER series AS t0, lag(v1) OVER series AS v0
    FROM known WINDOW series AS (PARTITION BY city_name, variable_name ORDER BY t1)),
hours AS (
    SELECT *, epoch_us(date_trunc('hour', make_timestamp(t0))) + unnest(range(1, 7)) * 3600000000
               AS t
    FROM pairs WHERE t1 - t0 <= 6 * 3600000000),
line AS (
    SELECT *, v0 * (t1 - t) + v1 * (t - t0) AS weighted, (t1 - t0) * 1000 AS divisor
    FROM hours WHERE t < t1)
SELECT line.city_name, variable_name, make_timestamp(t) AS "timestamp",
       (sign(weighted) * ((2 * abs(weighted) + divisor) // (2 * divisor)))::DOUBLE / 1000
           AS filled_value,
       reading.city_name IS NOT NULL AS had_reading
FROM line LEFT JOIN {dedupe_latest} AS reading
    ON reading.city_name = line.city_name AND epoch_us(reading."timestamp") = t
