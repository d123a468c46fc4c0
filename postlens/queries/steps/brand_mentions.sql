SELECT post_id, pos, word, canonical FROM tokenize_posts JOIN brand_aliases ON word = alias
