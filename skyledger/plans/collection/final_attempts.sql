-- The attempt that ends each request under the retry policy.
WITH numbered AS (
    SELECT *, row_number() OVER (request ORDER BY attempt, response_id) AS attempts,
           count(*) OVER request AS recorded,
           coalesce(if(http_status IS NULL, error_kind IN ('timeout', 'connection'),
                       http_status IN (429, 500, 502, 503, 504)), false) AS transient
    FROM {api_calls} WINDOW request AS (PARTITION BY run_id, city_name))
SELECT * FROM numbered
WHERE NOT transient OR attempts IN (4, recorded)
QUALIFY attempts = min(attempts) OVER (PARTITION BY run_id, city_name)
