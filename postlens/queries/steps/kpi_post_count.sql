SELECT count(*) AS posts FROM scored_posts
