-- Sums over the 24 and 72 hours that end with each reading.
WITH exact AS (
    SELECT *, precipitation::DECIMAL(28, 6) AS rain, epoch_us("timestamp") AS micros
    FROM {plausible_readings})
SELECT city_name, "timestamp",
       round(sum(rain) OVER one_day, 2)::DOUBLE AS precipitation_24h_mm,
       count(rain) OVER one_day AS hours_24h,
       round(sum(rain) OVER three_days, 2)::DOUBLE AS precipitation_72h_mm,
       count(rain) OVER three_days AS hours_72h,
       max(wind_gusts_10m) OVER one_day AS max_gust_24h_kmh
FROM exact
WINDOW one_day AS (PARTITION BY city_name ORDER BY micros RANGE 86399999999 PRECEDING),
       three_days AS (PARTITION BY city_name ORDER BY micros RANGE 259199999999 PRECEDING)
