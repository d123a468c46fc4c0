SELECT post_id, brand FROM scored_posts WHERE brand IN ('zorvika', '042')
