-- Temperatures more than 6 degrees from the median of three or more neighbours.
WITH measured AS (
    SELECT city_name, "timestamp", temperature_2m,
           (temperature_2m::DECIMAL(28, 6) * 1000000)::DOUBLE AS millionths
    FROM {plausible_readings} WHERE temperature_2m IS NOT NULL)
SELECT own.city_name, own."timestamp", own.temperature_2m, count(*)::INT AS neighbours,
       median(near.millionths) / 1e6 AS neighbour_median,
       (own.millionths - median(near.millionths)) / 1e6 AS difference
FROM measured AS own JOIN {nearest_locations} USING (city_name)
JOIN measured AS near ON near.city_name = neighbour AND near."timestamp" = own."timestamp"
GROUP BY 1, 2, 3, own.millionths
HAVING neighbours >= 3 AND abs(difference) > 6
