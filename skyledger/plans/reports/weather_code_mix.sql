-- Each city's readings by code.
WITH codes AS (
    SELECT city_name, weather_code, count(*) AS hours, count(DISTINCT "timestamp"::DATE) AS days
    FROM {dedupe_latest} WHERE weather_code IS NOT NULL GROUP BY ALL)
SELECT *, hours / sum(hours) OVER city AS share,
       weather_code BETWEEN 65 AND 99 AS is_severe_weather,
       row_number() OVER (city ORDER BY hours DESC, weather_code DESC) = 1 AS is_most_common
FROM codes WINDOW city AS (PARTITION BY city_name)
