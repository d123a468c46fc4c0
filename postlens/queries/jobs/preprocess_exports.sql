SELECT file_path, brand, story_id, source, date, combined_text, processed_text, tags_str, topics_str, COLUMNS('^topic_')
FROM analysed_records WHERE feed = 'export'
