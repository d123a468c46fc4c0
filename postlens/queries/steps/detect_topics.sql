SELECT post_id, unnest(topics) AS topic FROM analysed_records WHERE feed = 'loaded'
