WITH logits AS (
    SELECT post_id, coalesce(sum(w_neg), 0) AS neg, 0.0625 + coalesce(sum(w_neu), 0) AS neu,
           coalesce(sum(w_pos), 0) AS pos, greatest(neg, neu, pos) AS top,
           exp(neg - top) + exp(neu - top) + exp(pos - top) AS total
    FROM (SELECT post_id, unnest(list_append(terms[:512], NULL)) AS token FROM distinct_posts)
    LEFT JOIN token_weights USING (token) GROUP BY post_id),
scores AS (
    SELECT brand, sentiment AS stored_sentiment, sentiment_confidence AS stored_confidence,
           0.8 * exp(pos - top) / total + 0.02 * len(list_filter(
               tags, lambda tag: tag IN ('TAG_EMO_POS', 'TAG_SLANG_POS', 'TAG_EXCLAM_STRONG'))) AS positive,
           0.8 * exp(neu - top) / total AS neutral,
           0.8 * exp(neg - top) / total + 0.02 * len(list_filter(
               tags, lambda tag: tag IN ('TAG_EMO_NEG', 'TAG_SLANG_NEG', 'TAG_PROFANITY'))) AS negative,
           greatest(positive, neutral, negative) AS best
    FROM distinct_posts JOIN logits USING (post_id))
SELECT brand, stored_sentiment,
       CASE best WHEN positive THEN 'positive' WHEN neutral THEN 'neutral' ELSE 'negative' END AS sentiment,
       count(*) AS posts, avg(stored_confidence) AS avg_stored_confidence,
       avg(round(best / (positive + neutral + negative), 4)) AS avg_confidence,
       posts / sum(posts) OVER (PARTITION BY brand, stored_sentiment) AS share
FROM scores GROUP BY brand, stored_sentiment, sentiment
