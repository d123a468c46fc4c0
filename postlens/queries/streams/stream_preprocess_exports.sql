SELECT file_path, brand, story_id, date, processed_text, tags_str, topics_str FROM preprocess_exports
