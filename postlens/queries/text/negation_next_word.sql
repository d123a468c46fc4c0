SELECT post_id, pos, word FROM record_tokens WHERE feed = 'loaded' AND negated
