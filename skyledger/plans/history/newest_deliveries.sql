-- The newest delivered row of each city and hour.
SELECT * EXCLUDE (response_id, position) FROM {$input}
QUALIFY row_number() OVER (PARTITION BY city_name, "timestamp"
                           ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
