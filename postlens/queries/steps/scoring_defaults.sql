SELECT post_id, coalesce(processed_text, '') AS processed_text, coalesce(len(tags), 0)::INT AS tag_count
FROM prepared_posts
