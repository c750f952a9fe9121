-- Runs of incomplete dates within a month, numbered into days of 10,000 calls.
WITH stored AS (
    SELECT city_name, "timestamp"::DATE AS date, count(DISTINCT "timestamp") AS hours
    FROM {stored_history} GROUP BY ALL),
wanted AS (
    SELECT *, (SELECT max(date) FROM stored) - unnest(range(90))::INT AS date FROM locations),
incomplete AS (
    SELECT *, date - (row_number() OVER (PARTITION BY city_name ORDER BY date))::INT AS stretch
    FROM wanted LEFT JOIN stored USING (city_name, date)
    WHERE date IS NOT NULL AND coalesce(hours, 0) < 24),
requests AS (
    SELECT city_name, latitude, longitude, min(date) AS start_date, max(date) AS end_date,
           sum(24 - coalesce(hours, 0))::BIGINT AS missing_hours
    FROM incomplete GROUP BY city_name, latitude, longitude, stretch, date_trunc('month', date))
SELECT *, (row_number() OVER (ORDER BY start_date DESC, city_name) - 1) // 10000 + 1 AS call_day
FROM requests
