WITH models AS (
    SELECT false AS is_candidate, * FROM token_weights UNION ALL SELECT true, * FROM fit_token_weights),
sums AS (
    SELECT post_id, is_candidate, sum(w_neg) AS w_neg, sum(w_neu) AS w_neu, sum(w_pos) AS w_pos
    FROM model_terms JOIN models USING (token) GROUP BY ALL),
logits AS (
    SELECT post_id, is_candidate, file_name, coalesce(tags, []) AS boosts, coalesce(w_neg, 0) AS neg,
           0.0625 + coalesce(w_neu, 0) AS neu, coalesce(w_pos, 0) AS pos, greatest(neg, neu, pos) AS top,
           exp(neg - top) + exp(neu - top) + exp(pos - top) AS total
    FROM (SELECT *, unnest([false, true]) AS is_candidate FROM prepared_posts) LEFT JOIN sums USING (post_id, is_candidate)),
scores AS (
    SELECT post_id, is_candidate, file_name,
           0.8 * exp(pos - top) / total + 0.02 * len(list_filter(
               boosts, lambda tag: tag IN ('TAG_EMO_POS', 'TAG_SLANG_POS', 'TAG_EXCLAM_STRONG'))) AS positive,
           0.8 * exp(neu - top) / total AS neutral,
           0.8 * exp(neg - top) / total + 0.02 * len(list_filter(
               boosts, lambda tag: tag IN ('TAG_EMO_NEG', 'TAG_SLANG_NEG', 'TAG_PROFANITY'))) AS negative
    FROM logits),
labelled AS (
    SELECT *, CASE greatest(positive, neutral, negative)
                  WHEN positive THEN 'positive' WHEN neutral THEN 'neutral' ELSE 'negative' END AS sentiment,
           round(greatest(positive, neutral, negative) / (positive + neutral + negative), 4) AS sentiment_confidence
    FROM scores)
SELECT post_id, replace(string_split(file_name, 'prepared_site_')[-1], '.parquet', '') AS brand,
       max(sentiment) FILTER (NOT is_candidate) OVER (PARTITION BY post_id) AS current_label,
       max(sentiment) FILTER (is_candidate) OVER (PARTITION BY post_id) AS candidate_label,
       sum(if(held_out AND label = sentiment, if(is_candidate, 1, -1), 0)) OVER () > 0 AS promoted,
       sentiment, sentiment_confidence
FROM labelled LEFT JOIN sentiment_labels USING (post_id)
QUALIFY is_candidate = promoted
