-- How the usual request of each location ends.
SELECT city_name, attempts, http_status, outcome FROM {last_calls:request_plan}
