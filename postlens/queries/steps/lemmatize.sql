SELECT post_id, pos, word, lemma FROM analysed_tokens WHERE lemma IS NOT NULL
