-- Each series after values beyond three standard deviations were removed until none was left.
WITH RECURSIVE clipped AS (
    SELECT city_name, variable_name, list(reading) AS remaining, count(*) AS total, 0 AS cuts
    FROM {single_values:dedupe_latest}
    WHERE reading IS NOT NULL
      AND variable_name IN ('temperature_2m', 'wind_gusts_10m', 'pressure_msl')
    GROUP BY city_name, variable_name
    UNION ALL
    SELECT city_name, variable_name, inliers, total, cuts + 1
    FROM (SELECT *, list_filter(remaining, lambda x: abs(x - mean) <= reach) AS inliers
          FROM (SELECT *, list_avg(remaining) AS mean,
                       3.00000000003e0 * list_stddev_pop(remaining) AS reach
                FROM clipped WHERE list_min(remaining) < list_max(remaining)))
    WHERE len(inliers) < len(remaining))
SELECT city_name, variable_name, len(remaining) AS kept, total - kept AS removed, cuts AS rounds,
       list_avg(remaining) AS mean_value, list_stddev_pop(remaining) AS stddev_value,
       list_min(remaining) AS lowest, list_max(remaining) AS highest
FROM clipped
QUALIFY cuts = max(cuts) OVER (PARTITION BY city_name, variable_name)
