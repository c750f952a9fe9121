-- The runs of each day.
WITH runs AS (
    SELECT *, if(isfinite(run_seconds), run_seconds, NULL) AS seconds,
           locations IS NOT NULL AND failed_locations IS NOT NULL AS has_both
    FROM ingest_runs)
SELECT started_at::DATE AS date, count(*) AS runs, count(*) FILTER (succeeded) AS succeeded_runs,
       count(*) FILTER (NOT succeeded) AS failed_runs,
       count(*) FILTER (succeeded IS NULL) AS unfinished_runs,
       (failed_runs + unfinished_runs) / count(*) AS failure_rate,
       sum(rows_loaded)::BIGINT AS rows_loaded, avg(seconds) AS avg_seconds,
       max(seconds) AS max_seconds,
       sum(failed_locations) FILTER (has_both) / nullif(sum(locations) FILTER (has_both), 0)
           AS location_failure_rate
FROM runs
GROUP BY 1
