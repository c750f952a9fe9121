-- The totals and coverage of each channel and of all.
SELECT coalesce(channel, 'all') AS channel, sum(days.spend)::DECIMAL(28, 2) AS spend,
       sum(impressions)::BIGINT AS impressions, sum(link_clicks)::BIGINT AS link_clicks,
       sum(days.conversions)::BIGINT AS conversions,
       sum(days.spend)::DOUBLE / nullif(sum(days.conversions), 0) AS cost_per_conversion,
       count(DISTINCT (days.channel, campaign_id)) AS campaigns,
       count(DISTINCT advertiser) AS advertisers, min(date) AS first_date, max(date) AS last_date,
       max(synced_at) AS last_synced_at
FROM {standardise_channels} AS days
GROUP BY ROLLUP (days.channel)
