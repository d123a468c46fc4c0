SELECT floor(avg(length(processed_text)))::BIGINT AS avg_length FROM scored_posts
