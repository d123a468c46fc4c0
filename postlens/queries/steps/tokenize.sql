SELECT post_id, array_to_string(words, ',') AS tokens FROM cleaned_records WHERE feed = 'loaded'
