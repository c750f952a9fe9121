-- Each run's requests by the status of their final attempt.
SELECT run_id, count(*) AS requested,
       count(*) FILTER (status IN ('empty_time', 'ragged_arrays', 'bad_timestamp', 'ok'))
           AS succeeded,
       requested - succeeded AS failed,
       count(*) FILTER (status = 'ok') AS usable,
       sum(if(status = 'ok', records, 0))::BIGINT AS total_rows,
       total_rows > 0 AS can_load
FROM {rated:final_attempts}
GROUP BY run_id
