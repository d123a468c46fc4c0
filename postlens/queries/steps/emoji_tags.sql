SELECT post_id, unnest(list_where(['TAG_EMO_POS', 'TAG_EMO_NEG'], [emo_pos, emo_neg])) AS tag FROM post_signal_tags
