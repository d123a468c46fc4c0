FROM normalize_posts JOIN analyze_text USING (post_id)
