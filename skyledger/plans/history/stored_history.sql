-- The history as stored, with its instants as plain UTC times.
SELECT * REPLACE ("timestamp"::TIMESTAMP AS "timestamp", fetched_at::TIMESTAMP AS fetched_at)
FROM hourly_history
