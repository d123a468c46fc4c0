WITH weights AS (SELECT range::INT AS alpha_pct, range / 100 AS a FROM range(10, 101, 10)),
scores AS (
    SELECT alpha_pct, label, a * p_pos + 0.1 * (1 - a) * boost_pos AS pos, a * p_neu AS neu,
           a * p_neg + 0.1 * (1 - a) * boost_neg AS neg,
           CASE greatest(pos, neu, neg) WHEN pos THEN 'positive' WHEN neu THEN 'neutral' ELSE 'negative' END AS guess
    FROM weights LEFT JOIN (
        FROM sentiment_logits JOIN boost_counts USING (post_id) JOIN sentiment_labels USING (post_id)
    ) ON label IS NOT NULL)
SELECT alpha_pct, count(label) AS judged, count(*) FILTER (guess = label) AS correct,
       correct / nullif(judged, 0) AS accuracy, row_number() OVER (ORDER BY correct DESC, alpha_pct DESC) = 1 AS best
FROM scores GROUP BY alpha_pct
