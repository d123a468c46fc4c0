SELECT post_id, pos, word, unnest(tags) AS tag FROM analysed_tokens
