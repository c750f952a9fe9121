-- Each location's requests by whether their final attempt is usable.
WITH results AS (
    SELECT run_id, city_name, fetched_at, if(outcome = 'answered', status, outcome) AS result
    FROM {rated:final_attempts} JOIN {fetch_with_retries} USING (run_id, city_name))
SELECT city_name, count(result) AS requests, count(*) FILTER (result = 'ok') AS usable,
       usable / nullif(requests, 0) AS usable_share,
       max(fetched_at) FILTER (result = 'ok') AS last_usable_at,
       coalesce(arg_max(result, (fetched_at, run_id)), 'not_fetched') AS last_result
FROM locations LEFT JOIN results USING (city_name)
GROUP BY city_name
