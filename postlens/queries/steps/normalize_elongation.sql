SELECT post_id, pos, word, form FROM analysed_tokens WHERE form <> word
