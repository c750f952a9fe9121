-- The first opening and the last closing record of each run that has a record.
WITH runs AS (
    SELECT run_id,
           arg_min(logged_at, line_no) FILTER (fields.message LIKE 'run opened%') AS opened_at,
           arg_max(logged_at, line_no) FILTER (fields.message LIKE 'run closed%') AS closed_at,
           arg_max(fields.message, line_no) FILTER (fields.message LIKE 'run closed%') AS closing,
           count(*) FILTER (fields.level = 'ERROR') AS errors,
           count(*) FILTER (fields.level = 'WARNING') AS warnings
    FROM {log_lines} WHERE logged_at IS NOT NULL GROUP BY run_id)
SELECT run_id, opened_at, closed_at,
       CASE WHEN closing IS NULL THEN 'unfinished' WHEN closing = 'run closed: ok' THEN 'ok'
            ELSE 'failed' END AS state,
       date_diff('second', opened_at, closed_at) AS duration_seconds, errors, warnings
FROM runs
