WITH counts AS (
    SELECT token, count(*) FILTER (label = 'negative') AS neg, count(*) FILTER (label = 'neutral') AS neu,
           count(*) FILTER (label = 'positive') AS pos
    FROM model_terms JOIN sentiment_labels USING (post_id) WHERE label IS NOT NULL AND NOT held_out GROUP BY token)
SELECT token, ln((neg + 1) / sum(neg + 1) OVER ()) AS w_neg, ln((neu + 1) / sum(neu + 1) OVER ()) AS w_neu,
       ln((pos + 1) / sum(pos + 1) OVER ()) AS w_pos
FROM counts
