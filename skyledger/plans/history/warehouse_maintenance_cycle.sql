-- The newest of each hour's current, appended and archived rows, in the tier of its date.
WITH winners AS (
    SELECT * EXCLUDE (is_stored), "timestamp"::DATE AS date
    FROM (SELECT *, true AS is_stored FROM {dedupe_latest}
          UNION ALL BY NAME SELECT *, true AS is_stored FROM {incremental_append}
          UNION ALL BY NAME SELECT *, false AS is_stored FROM {newest_deliveries:archived_hours})
    QUALIFY row_number() OVER (PARTITION BY city_name, "timestamp"
                               ORDER BY fetched_at DESC, is_stored DESC) = 1)
SELECT if(max(date) OVER () - date < 7, 'served', 'long_term') AS tier, * FROM winners
