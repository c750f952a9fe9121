-- The last sync of each campaign-day beside the figures of its first.
WITH earliest AS (
    SELECT channel, campaign_id, date, synced_at AS first_synced_at, spend AS first_spend,
           conversions AS first_conversions
    FROM {syncs} QUALIFY synced_at = min(synced_at) OVER (PARTITION BY channel, campaign_id, date))
SELECT *, spend IS DISTINCT FROM first_spend OR conversions IS DISTINCT FROM first_conversions
           AS restated
FROM {standardise_channels} JOIN earliest USING (channel, campaign_id, date)
