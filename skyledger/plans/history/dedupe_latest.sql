-- The current reading of each city and hour.
SELECT * FROM {distinct_fetches}
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY city_name, "timestamp")
