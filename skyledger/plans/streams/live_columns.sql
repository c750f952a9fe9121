-- The input's readings with the two indicators that need no other row.
SELECT * EXCLUDE (date, fetched_at), fetched_at FROM {with_indicators:$input}
