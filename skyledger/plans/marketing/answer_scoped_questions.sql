-- The totals of each answered question's scope over the syncs that were current on its day.
WITH questions AS (
    SELECT *, asked_at::DATE AS asked_on FROM assistant_questions
    WHERE outcome = 'answered' AND advertiser IS NOT NULL
      AND start_date IS NOT NULL AND end_date IS NOT NULL),
known AS (
    SELECT * FROM (SELECT DISTINCT asked_on FROM questions)
    JOIN {syncs} ON synced_at::DATE <= asked_on
    QUALIFY synced_at = max(synced_at) OVER (PARTITION BY asked_on, channel, campaign_id, date))
SELECT question_id, sum(spend)::DECIMAL(28, 2) AS spend, sum(conversions)::BIGINT AS conversions,
       count(date) AS campaign_days, count(DISTINCT known.channel) AS channels,
       min(date) AS first_date, max(date) AS last_date, max(synced_at) AS last_synced_at
FROM questions LEFT JOIN known
    ON known.asked_on = questions.asked_on AND known.advertiser = questions.advertiser
   AND known.channel = coalesce(questions.channel, known.channel)
   AND date BETWEEN start_date AND end_date
GROUP BY question_id
