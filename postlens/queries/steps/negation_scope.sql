SELECT post_id, pos, word, negated FROM record_tokens WHERE feed = 'loaded'
