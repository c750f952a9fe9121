-- How each request ends.
SELECT run_id, city_name, attempts::INT AS attempts, response_id, http_status,
       CASE WHEN http_status IS NULL THEN if(transient, error_kind, 'request_error')
            WHEN transient THEN 'retries_exhausted'
            WHEN http_status >= 400 THEN 'http_error'
            ELSE 'answered' END AS outcome
FROM {final_attempts}
