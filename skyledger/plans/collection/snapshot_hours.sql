-- The typed rows of the newest answers under one run stamp.
SELECT * REPLACE ((SELECT max(calls.fetched_at) FROM {api_calls} AS calls) AS fetched_at)
FROM {typed_hours:newest_answers}
