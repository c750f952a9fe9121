-- The haversine distance of locations with valid coordinates. 150 km is under 1.4 degrees.
WITH valid AS (
    SELECT city_name, radians(latitude) AS north, radians(longitude) AS east FROM locations
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
SELECT here.city_name, there.city_name AS neighbour,
       round(2 * 6371000 * asin(least(1, sqrt(
           sin((there.north - here.north) / 2) ^ 2
           + cos(here.north) * cos(there.north) * sin((there.east - here.east) / 2) ^ 2
       ))))::BIGINT AS distance_m
FROM valid AS here JOIN valid AS there
    ON there.north BETWEEN here.north - radians(1.4) AND here.north + radians(1.4)
WHERE here.city_name <> there.city_name
