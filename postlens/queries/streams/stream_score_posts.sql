SELECT * EXCLUDE (source, text_length) FROM enrich_raw_posts
