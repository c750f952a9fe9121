-- The current readings merged with the archive.
SELECT *, "timestamp"::DATE AS date FROM {merged_readings:archived_hours}
