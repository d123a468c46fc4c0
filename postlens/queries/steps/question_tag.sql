SELECT post_id, 'TAG_QUESTION_STRONG' AS tag FROM post_signal_tags WHERE question_strong
