-- Each day's calls by their place before, at or after the end of their request.
WITH numbered AS (
    SELECT run_id, city_name, fetched_at::DATE AS date,
           row_number() OVER (PARTITION BY run_id, city_name ORDER BY attempt, response_id) AS place
    FROM {api_calls})
SELECT date, count(*) AS calls, count(*) FILTER (place < attempts) AS retried_calls,
       count(*) FILTER (place = attempts) AS final_calls,
       count(*) FILTER (place > attempts) AS surplus_calls, count(*) / 10000 AS allowance_share
FROM numbered JOIN {fetch_with_retries} USING (run_id, city_name)
GROUP BY date
