-- The attempts in each window of an hour that starts on a quarter of an hour.
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM {api_calls})
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS attempts,
       count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (http_status IS NULL) AS unanswered, avg(elapsed_ms) AS avg_elapsed_ms
FROM windowed
GROUP BY window_start
