-- The missing dates before 2025-01-14: the last seven in one call, older ones by month.
WITH missing AS (
    SELECT city_name, latitude, longitude,
           unnest(range(coalesce((mark + INTERVAL 1 HOUR)::DATE, DATE '2025-01-07'),
                        DATE '2025-01-14', INTERVAL 1 DAY))::DATE AS day
    FROM locations LEFT JOIN {marks} USING (city_name))
SELECT city_name, latitude, longitude, if(day >= DATE '2025-01-07', 'forecast', 'archive') AS kind,
       min(day) AS start_date, max(day) AS end_date, count(*)::INT AS days
FROM missing
GROUP BY city_name, latitude, longitude, kind, date_trunc('month', day)
