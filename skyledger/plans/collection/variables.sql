-- The nine variables, and the expected unit of the eight measures.
SELECT * FROM (VALUES
    ('temperature_2m', '°C'), ('apparent_temperature', '°C'), ('relative_humidity_2m', '%'),
    ('precipitation', 'mm'), ('wind_speed_10m', 'km/h'), ('wind_gusts_10m', 'km/h'),
    ('pressure_msl', 'hPa'), ('cloud_cover', '%'), ('weather_code', NULL)
) AS listed (variable_name, unit)
