-- Each advertiser's week on a channel against the week before and against all channels.
WITH weeks AS (
    SELECT advertiser, channel, date_trunc('week', date)::DATE AS week_start,
           count(DISTINCT date) AS days, sum(spend)::DECIMAL(28, 2) AS spend,
           sum(conversions)::BIGINT AS conversions
    FROM {standardise_channels} WHERE advertiser IS NOT NULL GROUP BY ALL)
SELECT this.*, (this.spend - earlier.spend)::DECIMAL(28, 2) AS spend_change,
       this.conversions - earlier.conversions AS conversions_change,
       this.spend::DOUBLE / nullif(sum(this.spend) OVER all_channels, 0)::DOUBLE AS spend_share
FROM weeks AS this LEFT JOIN weeks AS earlier
    ON earlier.advertiser = this.advertiser AND earlier.channel = this.channel
   AND earlier.week_start = this.week_start - 7
WINDOW all_channels AS (PARTITION BY this.advertiser, this.week_start)
