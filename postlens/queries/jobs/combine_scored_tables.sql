SELECT 'history' AS origin, post_id, brand, date, NULL::BIGINT AS rating, topic_suggestions, sentiment,
       sentiment_confidence
FROM scored_posts
UNION ALL
SELECT 'new', post_id, brand, prepared_posts.date, rating, topic_suggestions, sentiment, sentiment_confidence
FROM prepared_posts JOIN score_posts USING (post_id)
