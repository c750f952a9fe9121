-- The typed rows of the recorded responses.
SELECT * FROM {typed_hours:api_calls}
