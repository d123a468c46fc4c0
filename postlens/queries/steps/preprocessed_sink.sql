SELECT post_id, brand, date, prepared_posts.processed_text FROM prepared_posts JOIN preprocessed_scan USING (post_id)
