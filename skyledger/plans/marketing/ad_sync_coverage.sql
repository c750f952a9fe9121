-- The dates and last sync of every account that is listed or has rows.
WITH synced AS (
    SELECT channel, account_id, count(DISTINCT campaign_id) AS seen, min(date) AS first_date,
           max(date) AS last_date,
           last_date - first_date + 1 - count(DISTINCT date) AS missing_dates,
           max(synced_at) AS last_synced_at
    FROM {standardise_channels} GROUP BY channel, account_id)
SELECT channel, account_id, advertiser, coalesce(seen, 0) AS campaigns, first_date, last_date,
       missing_dates, last_synced_at,
       coalesce(last_synced_at + INTERVAL 25 HOUR < max(last_synced_at) OVER (), true) AS is_stale
FROM ad_accounts FULL JOIN synced USING (channel, account_id)
