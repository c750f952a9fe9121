-- Each archive response once.
SELECT DISTINCT * REPLACE (fetched_at::TIMESTAMP AS fetched_at) FROM archive_responses
