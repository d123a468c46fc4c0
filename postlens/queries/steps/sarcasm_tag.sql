SELECT post_id, 'TAG_SARCASM' AS tag FROM post_signal_tags WHERE sarcasm
