WITH logits AS (
    SELECT post_id, coalesce(sum(w_neg), 0) AS logit_neg, 0.0625 + coalesce(sum(w_neu), 0) AS logit_neu,
           coalesce(sum(w_pos), 0) AS logit_pos, greatest(logit_neg, logit_neu, logit_pos) AS top,
           exp(logit_neg - top) + exp(logit_neu - top) + exp(logit_pos - top) AS total
    FROM prepared_posts LEFT JOIN model_terms USING (post_id) LEFT JOIN token_weights USING (token)
    GROUP BY post_id)
SELECT post_id, logit_neg, logit_neu, logit_pos, exp(logit_neg - top) / total AS p_neg,
       exp(logit_neu - top) / total AS p_neu, exp(logit_pos - top) / total AS p_pos
FROM logits
