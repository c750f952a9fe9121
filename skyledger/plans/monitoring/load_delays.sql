-- The days between each date and the first fetch of each of its hours.
WITH firsts AS (
    SELECT "timestamp"::DATE AS date, min(fetched_at) AS added_at,
           min(fetched_at)::DATE - "timestamp"::DATE AS delay
    FROM {stored_history} GROUP BY city_name, "timestamp")
SELECT date, count(*) AS hours, count(*) FILTER (delay > 1) AS late_hours,
       sum(delay)::DOUBLE / count(*) AS avg_delay_days, max(delay)::INT AS max_delay_days,
       max(added_at) AS last_added_at
FROM firsts
GROUP BY date
