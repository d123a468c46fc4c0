SELECT post_id, pos, word FROM analysed_tokens WHERE form IS NOT NULL
