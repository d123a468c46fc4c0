SELECT post_id, brand, date, sentiment, sentiment_confidence FROM scored_posts
