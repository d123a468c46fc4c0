-- The terms of each preprocessed post that the model reads.
SELECT post_id, unnest(regexp_extract_all(processed_text, '[^ ]+')[:512]) AS token FROM prepared_posts
