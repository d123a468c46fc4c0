SELECT post_id, p_neg, p_neu, p_pos,
       CASE greatest(logit_pos, logit_neu, logit_neg)
           WHEN logit_pos THEN 'positive' WHEN logit_neu THEN 'neutral' ELSE 'negative' END AS model_label
FROM sentiment_logits
