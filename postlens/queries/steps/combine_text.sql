SELECT post_id, combined_text FROM normalize_posts
