-- The first ten extreme hours of each city.
SELECT *, (row_number() OVER (
              PARTITION BY city_name
              ORDER BY precipitation DESC NULLS LAST, wind_gusts_10m DESC NULLS LAST, "timestamp"
          ))::INT AS place
FROM {extreme_hours}
QUALIFY place <= 10
