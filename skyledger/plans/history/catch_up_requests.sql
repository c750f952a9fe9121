-- The requests for the forecast calls of the incremental plan.
SELECT usual.* REPLACE (days AS past_days)
FROM {request_plan} AS usual JOIN {incremental_request_plan} USING (city_name)
WHERE kind = 'forecast'
