SELECT post_id, pos, word, term FROM analysed_tokens WHERE negated AND term IS NOT NULL
