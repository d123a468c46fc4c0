SELECT post_id, file_name, brand FROM raw_posts JOIN normalize_posts USING (post_id)
