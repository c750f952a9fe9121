-- The status of each recorded response.
SELECT response_id, run_id, city_name, status, records FROM {rated:api_calls}
