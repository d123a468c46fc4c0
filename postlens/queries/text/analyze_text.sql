SELECT post_id, processed_text, tags_str, topics_str FROM analysed_records WHERE feed = 'loaded'
