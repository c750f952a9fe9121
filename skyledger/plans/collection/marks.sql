-- Each city's last stored hour.
SELECT city_name, max("timestamp") AS mark FROM {stored_history} GROUP BY ALL
