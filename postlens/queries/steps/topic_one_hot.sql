SELECT post_id, COLUMNS('^topic_') FROM analysed_records WHERE feed = 'loaded'
