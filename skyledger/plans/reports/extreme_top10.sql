-- The first ten extreme hours of all cities.
SELECT * FROM {extreme_hours}
ORDER BY precipitation DESC NULLS LAST, wind_gusts_10m DESC NULLS LAST, city_name, "timestamp"
LIMIT 10
