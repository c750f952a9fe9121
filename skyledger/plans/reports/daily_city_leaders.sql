-- The three leading cities of each date and measure.
SELECT date, measure,
       (row_number() OVER (PARTITION BY date, measure ORDER BY measure_value DESC, city_name))::INT
           AS place,
       city_name, measure_value
FROM {day_measures:plausible_readings} UNPIVOT (measure_value FOR measure IN (
    total_precipitation_mm, max_temp_c, temp_range_c, max_wind_gust_kmh, severe_weather_hours))
QUALIFY place <= 3
