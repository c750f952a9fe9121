-- Each campaign-day's last sync of a date against that of the date synced before.
WITH daily AS (
    SELECT * FROM {syncs}
    QUALIFY synced_at
        = max(synced_at) OVER (PARTITION BY channel, campaign_id, date, synced_at::DATE)),
steps AS (
    SELECT *, lag(spend) OVER in_order AS old_spend,
           lag(conversions) OVER in_order AS old_conversions
    FROM daily WINDOW in_order AS (PARTITION BY channel, campaign_id, date ORDER BY synced_at)
    QUALIFY row_number() OVER in_order > 1)
SELECT channel, (synced_at::DATE - date)::INT AS age_days, count(*) AS resynced,
       count(*) FILTER (spend IS DISTINCT FROM old_spend
                        OR conversions IS DISTINCT FROM old_conversions) AS restated,
       restated / resynced AS restated_share,
       sum(abs(spend - old_spend))::DECIMAL(28, 2) AS spend_moved,
       sum(abs(conversions - old_conversions))::BIGINT AS conversions_moved
FROM steps
GROUP BY 1, 2
