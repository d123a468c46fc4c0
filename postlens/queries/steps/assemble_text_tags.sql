SELECT post_id, processed_text, tags_str FROM analyze_text
