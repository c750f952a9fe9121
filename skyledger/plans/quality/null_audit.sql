-- The null counts of the enriched table's columns that have any.
WITH counts AS (
    SELECT count(*) AS total_rows, count(*) - count(COLUMNS(*)) FROM {derive_hourly_fields})
SELECT column_name, null_count, total_rows, null_count / total_rows AS null_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME column_name VALUE null_count)
WHERE null_count > 0
