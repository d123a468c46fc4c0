SELECT post_id, parsed, processed_text, array_to_string(tags, ',') AS tags_str,
       array_to_string(topics, ',') AS topics_str
FROM assembled_records WHERE feed = 'loaded' AND parsed = (post_id IN (SELECT post_id FROM post_parses))
