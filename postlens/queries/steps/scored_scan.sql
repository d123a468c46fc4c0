SELECT post_id, brand, source, date, sentiment FROM scored_posts
