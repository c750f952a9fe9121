-- Severe readings grouped by the first reading that reaches them through a chain of links.
WITH RECURSIVE severe AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY "timestamp", city_name) AS id, *
    FROM {dedupe_latest} SEMI JOIN locations USING (city_name)
    WHERE weather_code BETWEEN 65 AND 99),
links AS MATERIALIZED (
    SELECT one.id, other.id AS next FROM severe AS one JOIN severe AS other USING (city_name)
    WHERE abs(epoch_us(one."timestamp") - epoch_us(other."timestamp")) <= 3600000000
    UNION ALL
    SELECT one.id, other.id FROM severe AS one JOIN {distances} USING (city_name)
    JOIN severe AS other ON other.city_name = neighbour AND other."timestamp" = one."timestamp"
    WHERE distance_m <= 50000),
reached (origin, id) AS (
    SELECT id, id FROM links GROUP BY id HAVING min(next) = id
    UNION
    SELECT origin, next FROM reached JOIN links USING (id) WHERE next > origin)
SELECT min("timestamp") AS first_timestamp, arg_min(city_name, id) AS first_city,
       max("timestamp") AS last_timestamp, count(DISTINCT city_name) AS cities,
       count(*) AS severe_hours, max(weather_code) AS max_weather_code
FROM severe JOIN (SELECT id, min(origin) AS storm FROM reached GROUP BY id) USING (id)
GROUP BY storm
