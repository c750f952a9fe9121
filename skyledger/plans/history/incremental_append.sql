-- The delivered hours that follow their city's last stored one.
SELECT delivered.*
FROM {newest_deliveries:flatten_hourly} AS delivered
LEFT JOIN (SELECT city_name, max("timestamp") AS mark FROM {stored_history} GROUP BY ALL)
    USING (city_name)
WHERE mark IS NULL OR "timestamp" > mark
