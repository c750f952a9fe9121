-- The current readings merged with the recorded responses.
SELECT * FROM {merged_readings:flatten_hourly}
