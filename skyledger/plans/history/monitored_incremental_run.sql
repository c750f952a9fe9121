-- What the incremental run of 2025-01-14 at 07:30 adds, and the freshness afterwards.
WITH added AS (
    SELECT DISTINCT city_name, "timestamp", fetched_at
    FROM {typed_hours:catch_up_answers} LEFT JOIN {marks} USING (city_name)
    WHERE mark IS NULL OR "timestamp" > mark),
expected AS (
    SELECT city_name, count(*) AS hours
    FROM (SELECT city_name, unnest(range(start_date, end_date + 1, INTERVAL 1 HOUR)) AS hour
          FROM {incremental_request_plan} WHERE kind = 'forecast')
    LEFT JOIN {marks} USING (city_name)
    WHERE mark IS NULL OR hour > mark GROUP BY ALL),
backlog AS (
    SELECT city_name, sum(days)::BIGINT AS days
    FROM {incremental_request_plan} WHERE kind = 'archive' GROUP BY ALL),
latest AS (
    SELECT city_name, count(*) FILTER (is_new) AS gained, max("timestamp") AS last_timestamp,
           max(fetched_at) AS last_fetched_at,
           last_fetched_at >= TIMESTAMP '2025-01-13 06:30:00' AS is_fresh
    FROM (SELECT *, true AS is_new FROM added
          UNION ALL SELECT city_name, "timestamp", fetched_at, false FROM {stored_history})
    GROUP BY city_name)
SELECT city_name, coalesce(status, 'up_to_date') AS status, coalesce(hours, 0) AS expected_rows,
       coalesce(gained, 0) AS appended_rows, coalesce(days, 0) AS backlog_days,
       last_timestamp, last_fetched_at, is_fresh IS NOT true AS is_stale,
       NOT EXISTS (FROM latest AS every_city WHERE every_city.is_fresh) AS table_stale
FROM locations
LEFT JOIN {rated:catch_up_answers} USING (city_name)
LEFT JOIN expected USING (city_name)
LEFT JOIN backlog USING (city_name)
LEFT JOIN latest USING (city_name)
