-- The current readings merged with the input's deliveries. The stored row wins a tie.
SELECT * EXCLUDE (is_stored)
FROM (SELECT *, true AS is_stored FROM {dedupe_latest}
      UNION ALL BY NAME SELECT *, false AS is_stored FROM {newest_deliveries:$input})
QUALIFY row_number() OVER (PARTITION BY city_name, "timestamp"
                           ORDER BY fetched_at DESC, is_stored DESC) = 1
