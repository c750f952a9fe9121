-- Questions by their words without those of any advertiser's name.
WITH name_words AS (
    SELECT lower(unnest(regexp_extract_all(advertiser, '\p{L}+'))) AS word FROM ad_accounts),
question_words AS (
    SELECT question_id, lower(unnest(words)) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, regexp_extract_all(question, '\p{L}+') AS words FROM assistant_questions)),
patterns AS (
    SELECT question_id, string_agg(word, ' ' ORDER BY place) AS wording
    FROM question_words ANTI JOIN name_words USING (word) GROUP BY ALL)
SELECT coalesce(wording, '') AS pattern, count(*) AS asked, count(DISTINCT user_id) AS users,
       count(*) FILTER (outcome = 'answered') AS answered,
       count(*) FILTER (outcome = 'failed') AS failed,
       failed / nullif(answered + failed, 0) AS failure_rate,
       max(asked_at)::TIMESTAMP AS last_asked_at
FROM assistant_questions LEFT JOIN patterns USING (question_id)
GROUP BY 1
