-- The summary of the city-days in which the merge inserts or replaces an hour.
WITH touched AS (
    SELECT DISTINCT city_name, "timestamp"::DATE AS date
    FROM {upserted_readings} ANTI JOIN {dedupe_latest} USING (city_name, "timestamp", fetched_at))
SELECT revised.*,
       CASE WHEN earlier.severe_weather_hours IS NULL THEN 'inserted'
            WHEN revised IS DISTINCT FROM earlier THEN 'updated'
            ELSE 'unchanged' END AS change
FROM {day_measures:upserted_readings} AS revised
SEMI JOIN touched USING (city_name, date)
LEFT JOIN {day_measures:dedupe_latest} AS earlier USING (city_name, date)
