-- Temperatures more than three standard deviations from the same time of the 14 days before.
WITH measured AS (SELECT * FROM {plausible_readings} WHERE temperature_2m IS NOT NULL),
wanted AS (
    SELECT *, "timestamp" - to_days(unnest(range(1, 15))::INT) AS earlier_at FROM measured),
scored AS (
    SELECT wanted.city_name, wanted."timestamp", wanted.temperature_2m, count(*) AS baseline_days,
           stddev_samp(earlier.temperature_2m) AS baseline_stddev,
           (wanted.temperature_2m - avg(earlier.temperature_2m)) / nullif(baseline_stddev, 0)
               AS z_score
    FROM wanted JOIN measured AS earlier
        ON earlier.city_name = wanted.city_name AND earlier."timestamp" = earlier_at
    GROUP BY 1, 2, 3 HAVING count(*) >= 7 AND count(DISTINCT earlier.temperature_2m) > 1)
SELECT *, if(z_score > 0, 'warm', 'cool') AS direction FROM scored WHERE round(abs(z_score), 10) > 3
