-- Each location's rows in the published table against 168 hours.
SELECT city_name, 168::BIGINT AS expected_rows, count("timestamp") AS loaded_rows,
       count(DISTINCT "timestamp") AS distinct_hours, loaded_rows - 168 AS difference,
       CASE WHEN loaded_rows = 0 THEN 'absent' WHEN distinct_hours < 168 THEN 'short'
            WHEN loaded_rows > 168 THEN 'excess' ELSE 'complete' END AS status
FROM locations LEFT JOIN {snapshot_hours} USING (city_name)
GROUP BY city_name
