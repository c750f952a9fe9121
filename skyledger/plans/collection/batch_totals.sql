-- The size and the time span of the table that the daily job publishes.
SELECT (SELECT count(*) FROM {newest_answers} SEMI JOIN locations USING (city_name)) AS responses,
       count(DISTINCT response_id) AS usable_responses, count(*) AS total_rows,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM {snapshot_hours}
