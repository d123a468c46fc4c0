SELECT post_id, raw_posts.date, normalize_posts.date AS utc FROM raw_posts JOIN normalize_posts USING (post_id)
