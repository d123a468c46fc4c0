WITH judged AS (SELECT label AS human, sentiment FROM score_posts JOIN sentiment_labels USING (post_id)),
counts AS (
    SELECT label, count(*) FILTER (human = label) AS actual, count(*) FILTER (sentiment = label) AS predicted,
           count(*) FILTER (human = label AND sentiment = 'positive') AS as_positive,
           count(*) FILTER (human = label AND sentiment = 'neutral') AS as_neutral,
           count(*) FILTER (human = label AND sentiment = 'negative') AS as_negative,
           count(*) FILTER (human = label AND sentiment = label) AS correct
    FROM (SELECT unnest(['positive', 'neutral', 'negative']) AS label) LEFT JOIN judged ON human IS NOT NULL
    GROUP BY label)
SELECT * EXCLUDE (correct), correct / nullif(predicted, 0) AS precision_rate,
       correct / nullif(actual, 0) AS recall_rate, 2 * correct / nullif(actual + predicted, 0) AS f1
FROM counts
