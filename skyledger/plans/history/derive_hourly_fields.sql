-- The current readings with their derived fields.
SELECT * FROM {enriched:dedupe_latest}
