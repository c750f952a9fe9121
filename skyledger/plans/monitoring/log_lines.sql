-- Each log line once. Only records have a time and fields.
WITH matched AS (
    SELECT DISTINCT run_id, line_no,
           regexp_extract(
               line, '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d) {2,}([A-Z]+) {2,}([^ ]+) {2,}(.*)$',
               ['time', 'level', 'logger', 'message']) AS parts
    FROM run_logs)
SELECT run_id, line_no, try_strptime(parts.time, '%Y-%m-%d %H:%M:%S') AS logged_at,
       if(logged_at IS NULL, NULL, parts) AS fields
FROM matched
