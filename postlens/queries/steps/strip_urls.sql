SELECT post_id, cleaned AS text FROM cleaned_records WHERE feed = 'loaded'
