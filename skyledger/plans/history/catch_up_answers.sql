-- The last call of each of the incremental job's requests.
SELECT * FROM {last_calls:catch_up_requests}
