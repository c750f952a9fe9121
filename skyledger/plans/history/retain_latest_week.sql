-- Each city's rows inside and before the latest seven dates.
SELECT if("timestamp"::DATE > (SELECT max("timestamp")::DATE - 7 FROM {stored_history}),
          'served', 'long_term') AS tier,
       city_name, count(*) AS row_count,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM {stored_history}
GROUP BY 1, 2
