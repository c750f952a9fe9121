-- Each variable's changes between an hour's first and last fetch.
WITH ends AS (
    SELECT variable_name, city_name, first(reading ORDER BY fetched_at) AS earliest,
           last(reading ORDER BY fetched_at) AS latest
    FROM {single_values:distinct_fetches}
    GROUP BY variable_name, city_name, "timestamp" HAVING count(*) > 1),
sized AS (
    SELECT *, if(variable_name <> 'weather_code' AND earliest <> latest,
                 abs(latest - earliest), NULL) AS size
    FROM ends)
SELECT variable_name, count(city_name) AS compared, count(*) FILTER (earliest <> latest) AS changed,
       count(latest) FILTER (earliest IS NULL) AS filled,
       count(earliest) FILTER (latest IS NULL) AS lost,
       avg(size) AS mean_abs_change, max(size) AS max_abs_change
FROM {variables} LEFT JOIN sized USING (variable_name)
GROUP BY variable_name
