-- Each recorded attempt once.
SELECT DISTINCT * REPLACE (fetched_at::TIMESTAMP AS fetched_at) FROM api_responses
