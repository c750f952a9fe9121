-- Every feed row with a real date, in the standard columns.
WITH mapped AS (
    SELECT 'search' AS channel, campaign_id, report_date AS date, customer_id AS account_id,
           campaign_name AS campaign,
           round(metrics.cost_micros::DECIMAL(30, 0) * 0.000001, 2)::DECIMAL(18, 2) AS spend,
           metrics.impressions AS impressions, metrics.interactions AS link_clicks,
           metrics.conversions AS conversions, synced_at
    FROM search_ad_feed
    UNION ALL
    SELECT 'social', campaign_id,
           if(regexp_full_match(date_start, '\d{4}-\d\d-\d\d'), try_cast(date_start AS DATE), NULL),
           ad_account_id, campaign_title,
           if(regexp_full_match(amount_spent, ' *-?\d+(\.\d+)? *'),
              try_cast(amount_spent AS DECIMAL(18, 2)), NULL),
           times_shown,
           if(actions IS NULL, NULL, coalesce(list_sum(
               [a.total FOR a IN actions IF a.action_type = 'link_click']), 0))::BIGINT,
           if(actions IS NULL, NULL, coalesce(list_sum(
               [a.total FOR a IN actions IF a.action_type IN ('purchase', 'lead')]), 0))::BIGINT,
           pulled_at
    FROM social_ad_feed)
SELECT DISTINCT channel, campaign_id, date, account_id, advertiser, campaign, spend, impressions,
       link_clicks, conversions, synced_at::TIMESTAMP AS synced_at
FROM mapped LEFT JOIN ad_accounts USING (channel, account_id)
WHERE date IS NOT NULL
