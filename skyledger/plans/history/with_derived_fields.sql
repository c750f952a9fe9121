-- The input's rows with all derived fields. A daily mean belongs to one response, city and date.
-- In hundredths the deviation is excess / divisor, rounded in integers with halves to even.
WITH exact AS (
    SELECT *, (temperature_2m::DECIMAL(28, 6) * 1000000)::HUGEINT AS millionths
    FROM (SELECT * FROM {with_indicators:$input}
          UNION ALL BY NAME SELECT NULL::BIGINT AS response_id WHERE false)),
fraction AS (
    SELECT *, millionths * count(millionths) OVER day - sum(millionths) OVER day AS excess,
           nullif(count(millionths) OVER day, 0) * 10000 AS divisor
    FROM exact WINDOW day AS (PARTITION BY response_id, city_name, date)),
split AS (SELECT *, abs(excess) // divisor AS whole, abs(excess) % divisor AS rest FROM fraction)
SELECT * EXCLUDE (millionths, excess, divisor, whole, rest), hour("timestamp") AS hour,
       (sign(excess) * (whole + (2 * rest + whole % 2 > divisor)::INT))::DOUBLE / 100
           AS temp_deviation_from_daily_mean
FROM split
