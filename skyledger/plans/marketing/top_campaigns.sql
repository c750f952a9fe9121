-- Each advertiser's five campaigns with the most spend.
WITH campaigns AS (
    SELECT advertiser, channel, campaign_id, arg_max(campaign, date) AS campaign,
           sum(spend)::DECIMAL(28, 2) AS spend, sum(conversions)::BIGINT AS conversions
    FROM {standardise_channels} WHERE advertiser IS NOT NULL GROUP BY ALL)
SELECT advertiser,
       (row_number() OVER (PARTITION BY advertiser
                           ORDER BY spend DESC NULLS LAST, channel, campaign_id))::INT AS place,
       * EXCLUDE advertiser, spend::DOUBLE / nullif(conversions, 0) AS cost_per_conversion
FROM campaigns
QUALIFY place <= 5
