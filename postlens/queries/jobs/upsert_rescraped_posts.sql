SELECT brand, story_id, post_id, rating, processed_text,
       min(scraped_at) OVER (PARTITION BY brand, story_id) AS first_seen, scraped_at AS last_seen
FROM raw_posts JOIN normalize_posts USING (post_id) JOIN analyze_text USING (post_id)
WHERE story_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY brand, story_id ORDER BY scraped_at DESC, post_id DESC) = 1
