-- Reported against stored rows for each run stamp.
WITH reported AS (
    SELECT fetched_at::TIMESTAMP AS fetched_at, count(*) AS reports,
           sum(rows_loaded)::BIGINT AS rows_reported
    FROM ingest_runs WHERE fetched_at IS NOT NULL GROUP BY ALL),
stored AS (
    SELECT fetched_at, count(*) AS found, count(DISTINCT (city_name, "timestamp")) AS hours
    FROM {stored_history} GROUP BY ALL)
SELECT fetched_at, coalesce(reports, 0) AS runs, rows_reported, coalesce(found, 0) AS rows_stored,
       coalesce(hours, 0) AS distinct_hours,
       CASE sign(rows_stored - rows_reported) WHEN 0 THEN 'match' WHEN -1 THEN 'short'
            WHEN 1 THEN 'excess' ELSE 'unreported' END AS status
FROM reported FULL JOIN stored USING (fetched_at)
