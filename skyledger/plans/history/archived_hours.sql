-- The delivered archive hours that lie in the range asked for.
SELECT hours.*
FROM {typed_hours:archive_calls} AS hours JOIN {archive_calls} USING (response_id)
WHERE "timestamp"::DATE BETWEEN start_date AND end_date
