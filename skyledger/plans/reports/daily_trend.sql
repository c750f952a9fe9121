-- Each city-day against the day before and within its trailing week.
WITH days AS (
    SELECT *, avg_temp_c::DECIMAL(28, 6) AS warmth, total_precipitation_mm::DECIMAL(28, 6) AS rain
    FROM {day_measures:plausible_readings})
SELECT city_name, date, avg_temp_c, total_precipitation_mm,
       if(lag(date) OVER series = date - 1, warmth - lag(warmth) OVER series, NULL)::DOUBLE
           AS temp_change_c,
       count(warmth) OVER seven AS days_7d,
       round((avg(warmth) OVER seven)::DECIMAL(32, 10), 2)::DOUBLE AS avg_temp_7d_c,
       (sum(rain) OVER seven)::DOUBLE AS precipitation_7d_mm
FROM days
WINDOW series AS (PARTITION BY city_name ORDER BY date),
       seven AS (PARTITION BY city_name ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)
