-- The five nearest other locations within 150 km.
SELECT city_name, neighbour,
       (row_number() OVER (PARTITION BY city_name ORDER BY distance_m, neighbour))::INT
           AS neighbour_rank,
       distance_m
FROM {distances}
WHERE distance_m <= 150000
QUALIFY neighbour_rank <= 5
