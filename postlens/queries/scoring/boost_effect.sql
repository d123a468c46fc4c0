SELECT brand, model_label, sentiment, count(*) AS posts,
       posts / sum(posts) OVER (PARTITION BY brand, model_label) AS share
FROM score_posts JOIN custom_model_inference USING (post_id) GROUP BY brand, model_label, sentiment
