-- The candidate rows that are null in each required column.
WITH candidates AS (
    SELECT response_id,
           if(latitude IS NULL, ['latitude', 'longitude'], [])
               || if(instant IS NULL, ['timestamp', 'date', 'hour'], []) AS unfilled
    FROM {rated:api_calls}
    JOIN {elements:api_calls} USING (response_id) LEFT JOIN locations USING (city_name)
    WHERE status IN ('ok', 'bad_timestamp') AND name = 'time'),
required AS (
    SELECT unnest(['city_name', 'latitude', 'longitude', 'timestamp', 'date', 'hour',
                   'fetched_at']) AS column_name)
SELECT column_name, count(response_id) AS null_rows, count(DISTINCT response_id) AS responses,
       (SELECT count(*) FROM candidates) AS checked_rows, null_rows = 0 AS passed
FROM required
LEFT JOIN (SELECT response_id, unnest(unfilled) AS column_name FROM candidates) USING (column_name)
GROUP BY column_name
