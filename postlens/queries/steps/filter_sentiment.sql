SELECT post_id, sentiment FROM scored_posts WHERE sentiment IN ('negative', 'neutral')
