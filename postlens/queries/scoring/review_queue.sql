WITH posts AS (
    SELECT *, sentiment = 'positive' AND list_contains(tags, 'TAG_SARCASM') AS sarcastic_praise FROM distinct_posts)
SELECT brand,
       row_number() OVER (PARTITION BY brand ORDER BY sarcastic_praise DESC, sentiment_confidence, post_id)::INT AS place,
       post_id, sarcastic_praise, sentiment, sentiment_confidence, combined_text
FROM posts QUALIFY place <= 20
