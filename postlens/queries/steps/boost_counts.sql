SELECT post_id, count(*) FILTER (tag IN ('TAG_EMO_POS', 'TAG_SLANG_POS', 'TAG_EXCLAM_STRONG')) AS boost_pos,
       count(*) FILTER (tag IN ('TAG_EMO_NEG', 'TAG_SLANG_NEG', 'TAG_PROFANITY')) AS boost_neg
FROM (SELECT post_id, unnest(list_append(tags, NULL)) AS tag FROM prepared_posts) GROUP BY post_id
