SELECT brand, token AS term, count(*) AS occurrences, count(DISTINCT post_id) AS posts, sum(w_neg - w_pos) AS push,
       row_number() OVER (PARTITION BY brand ORDER BY push DESC, token)::INT AS place
FROM score_posts JOIN model_terms USING (post_id) JOIN token_weights USING (token)
WHERE sentiment = 'negative' AND w_neg > w_pos
GROUP BY brand, token QUALIFY place <= 10
