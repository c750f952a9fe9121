-- The input's rows with their date, heat index and severe flag.
SELECT * EXCLUDE (t, r), "timestamp"::DATE AS date,
       CASE WHEN t >= 27 AND r >= 40
            THEN round_even((-8.784695e0 + 1.61139411e0 * t + 2.338549e0 * r
                             - 0.14611605e0 * t * r - 0.012308094e0 * (t * t)
                             - 0.016424828e0 * (r * r) + 0.002211732e0 * (t * t) * r
                             + 0.00072546e0 * t * (r * r)
                             - 0.000003582e0 * (t * t) * (r * r)) * 10, 0) / 10
            ELSE t END AS heat_index,
       coalesce(weather_code BETWEEN 65 AND 99, false) AS is_severe_weather
FROM (SELECT *, temperature_2m AS t, relative_humidity_2m AS r FROM {$input})
