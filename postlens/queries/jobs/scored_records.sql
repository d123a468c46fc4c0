-- Scraped records after analysis and scoring.
WITH terms AS (SELECT feed, post_id, unnest(string_split(processed_text, ' ')[:512]) AS token FROM analysed_records),
logits AS (
    SELECT feed, post_id, coalesce(sum(w_neg), 0) AS neg, 0.0625 + coalesce(sum(w_neu), 0) AS neu,
           coalesce(sum(w_pos), 0) AS pos, greatest(neg, neu, pos) AS top,
           exp(neg - top) + exp(neu - top) + exp(pos - top) AS total
    FROM terms LEFT JOIN token_weights USING (token) GROUP BY feed, post_id),
scores AS (
    SELECT analysed_records.*,
           0.8 * exp(pos - top) / total + 0.02 * len(list_filter(
               tags, lambda tag: tag IN ('TAG_EMO_POS', 'TAG_SLANG_POS', 'TAG_EXCLAM_STRONG'))) AS positive,
           0.8 * exp(neu - top) / total AS neutral,
           0.8 * exp(neg - top) / total + 0.02 * len(list_filter(
               tags, lambda tag: tag IN ('TAG_EMO_NEG', 'TAG_SLANG_NEG', 'TAG_PROFANITY'))) AS negative
    FROM analysed_records JOIN logits USING (feed, post_id))
SELECT *, CASE greatest(positive, neutral, negative)
              WHEN positive THEN 'positive' WHEN neutral THEN 'neutral' ELSE 'negative' END AS sentiment,
       round(greatest(positive, neutral, negative) / (positive + neutral + negative), 4) AS sentiment_confidence
FROM scores
