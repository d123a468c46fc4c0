SELECT post_id, brand, NULL::BIGINT AS rating, sentiment FROM scored_posts
UNION ALL SELECT post_id, brand, rating, NULL FROM prepared_posts JOIN preprocessed_scan USING (post_id)
