-- Each ERROR record with the continuation lines up to the next record.
WITH owned AS (
    SELECT *, count(logged_at) OVER (PARTITION BY run_id ORDER BY line_no) AS record
    FROM {log_lines})
SELECT run_id, line_no, job_name, logged_at, fields.logger AS logger, fields.message AS message,
       count(*) OVER (PARTITION BY run_id, record) - 1 AS detail_lines
FROM owned LEFT JOIN ingest_runs USING (run_id)
QUALIFY fields.level = 'ERROR'
