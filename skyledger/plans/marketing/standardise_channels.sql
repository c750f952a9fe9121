-- The last sync of each channel, campaign and date.
SELECT * FROM {syncs}
QUALIFY synced_at = max(synced_at) OVER (PARTITION BY channel, campaign_id, date)
