-- The current reading of each city's latest hour.
SELECT * FROM {live_columns:dedupe_latest}
QUALIFY "timestamp" = max("timestamp") OVER (PARTITION BY city_name)
