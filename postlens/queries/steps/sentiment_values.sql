SELECT DISTINCT sentiment FROM scored_posts
