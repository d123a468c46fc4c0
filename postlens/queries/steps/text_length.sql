SELECT post_id, length(processed_text) AS text_length FROM scored_posts
