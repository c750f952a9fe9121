-- The table that the daily job publishes.
SELECT * FROM {enriched:snapshot_hours}
