SELECT post_id, boost_pos, boost_neg, (0.8 * p_neg + 0.02 * boost_neg) / total AS score_neg,
       0.8 * p_neu / total AS score_neu, (0.8 * p_pos + 0.02 * boost_pos) / total AS score_pos
FROM sentiment_logits JOIN (SELECT *, 0.8 + 0.02 * (boost_pos + boost_neg) AS total FROM boost_counts) USING (post_id)
