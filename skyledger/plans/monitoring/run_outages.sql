-- The periods of more than 25 hours that follow a job's success.
WITH runs AS (SELECT job_name, started_at::TIMESTAMP AS started_at, succeeded FROM ingest_runs),
periods AS (
    SELECT job_name, started_at AS last_success_at,
           lead(started_at) OVER (PARTITION BY job_name ORDER BY started_at) AS recovered_at
    FROM (SELECT DISTINCT job_name, started_at FROM runs WHERE succeeded)),
measured AS (
    SELECT *, (epoch_us(coalesce(recovered_at, (SELECT max(started_at) FROM runs)))
               - epoch_us(last_success_at)) / 3.6e9 AS outage_hours,
           (SELECT count(*) FROM runs
            WHERE runs.job_name = periods.job_name AND succeeded IS NOT true
              AND started_at > last_success_at
              AND (recovered_at IS NULL OR started_at < recovered_at)) AS failed_runs
    FROM periods)
SELECT *, if(failed_runs = 0, 'not_triggered', 'failed') AS cause
FROM measured WHERE outage_hours > 25
