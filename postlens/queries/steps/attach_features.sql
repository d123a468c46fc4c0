SELECT post_id, story_id, author_id, rating, source, scraped_at, processed_text, tags_str, topics_str
FROM raw_posts JOIN analyze_text USING (post_id)
