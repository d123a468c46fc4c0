SELECT post_id, pos, word, term, array_to_string(tags, ',') AS tags_str FROM analysed_tokens
