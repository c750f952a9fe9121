-- The final attempt of each city's newest request.
SELECT * FROM {final_attempts}
SEMI JOIN (SELECT city_name, arg_max(run_id, (fetched_at, run_id)) AS run_id
           FROM {api_calls} GROUP BY city_name) USING (city_name, run_id)
