-- The call that ends each request of the input, as the table of replies answers it.
WITH calls AS (
    SELECT asked.city_name, call, reply_id IS NULL OR elapsed_ms > 30000 AS failed, body,
           if(failed, NULL, http_status) AS status_code,
           CASE WHEN reply_id IS NULL THEN 'connection' WHEN failed THEN 'timeout'
                ELSE error_kind END AS error,
           coalesce(if(status_code IS NULL, error IN ('timeout', 'connection'),
                       status_code IN (429, 500, 502, 503, 504)), false) AS transient
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS call FROM {$input}) AS asked
    LEFT JOIN service_replies AS reply
        ON (asked.latitude, asked.longitude, asked.hourly, asked.past_days, asked.forecast_days,
            asked.timezone)
            = (reply.latitude, reply.longitude, reply.hourly, reply.past_days, reply.forecast_days,
               reply.timezone)
        AND attempt <= call
    QUALIFY row_number() OVER (PARTITION BY city_name, call
                               ORDER BY attempt DESC, reply_id DESC) = 1)
SELECT city_name, hash(city_name) AS response_id, TIMESTAMP '2025-01-14 07:30:00' AS fetched_at,
       call AS attempts, status_code AS http_status, body,
       CASE WHEN status_code IS NULL THEN if(transient, error, 'request_error')
            WHEN transient THEN 'retries_exhausted'
            WHEN status_code >= 400 THEN 'http_error'
            ELSE 'answered' END AS outcome
FROM calls
WHERE NOT transient OR call = 4
QUALIFY call = min(call) OVER (PARTITION BY city_name)
