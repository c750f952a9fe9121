-- What a history partitioned by date holds for each date. Its files are left open.
SELECT "timestamp"::DATE AS date, count(*) AS row_count, count(DISTINCT city_name) AS cities,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       max(fetched_at) AS last_fetched_at
FROM {stored_history}
GROUP BY ALL
