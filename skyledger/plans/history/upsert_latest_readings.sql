-- The merged readings with their derived fields.
SELECT * FROM {enriched:upserted_readings}
