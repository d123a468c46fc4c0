SELECT post_id, 'TAG_LAUGHTER' AS tag FROM post_signal_tags WHERE laughter
