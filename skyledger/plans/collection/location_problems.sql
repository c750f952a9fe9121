-- The locations that give the daily job no rows, and the variables that the others lack.
WITH judged AS (
    SELECT locations.city_name, answer.response_id, answer.http_status,
           CASE WHEN outcome IS NULL THEN 'not_fetched' WHEN outcome <> 'answered' THEN outcome
                ELSE status END AS reason
    FROM locations
    LEFT JOIN {rated:newest_answers} AS answer USING (city_name)
    LEFT JOIN {fetch_with_retries} USING (response_id))
SELECT city_name, NULL::VARCHAR AS variable_name,
       if(reason = 'empty_time', 'WARNING', 'ERROR') AS level, reason, response_id, http_status
FROM judged WHERE reason <> 'ok'
UNION ALL
SELECT city_name, variable_name, 'WARNING', 'absent_variable', response_id, http_status
FROM judged, {variables}
WHERE reason = 'ok' AND NOT EXISTS (
    FROM {series:newest_answers} AS delivered
    WHERE delivered.response_id = judged.response_id AND name = variable_name)
