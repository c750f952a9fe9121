-- The stream ends with the same report as the batch query.
SELECT * FROM {daily_summary}
