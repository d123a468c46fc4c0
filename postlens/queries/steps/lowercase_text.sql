SELECT post_id, lowered AS text FROM cleaned_records WHERE feed = 'loaded'
