SELECT post_id, 'TAG_EXCLAM_STRONG' AS tag FROM post_signal_tags WHERE exclam_strong
