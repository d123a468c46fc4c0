SELECT post_id, brand, date, combined_text FROM normalized_records WHERE feed = 'loaded'
