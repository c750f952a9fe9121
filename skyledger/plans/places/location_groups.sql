-- Everything that each location reaches by links of at most 15 km.
WITH RECURSIVE reached (origin, city_name) AS (
    SELECT city_name, city_name FROM locations
    UNION
    SELECT origin, neighbour FROM reached JOIN {distances} USING (city_name)
    WHERE distance_m <= 15000)
SELECT origin AS city_name, min(city_name) AS group_name, count(*) AS group_size
FROM reached
GROUP BY origin
