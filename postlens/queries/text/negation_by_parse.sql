SELECT head.post_id, head.pos, head.word, count(*) AS negators
FROM tokenize_posts AS negator JOIN post_parses USING (post_id)
JOIN tokenize_posts AS head ON head.post_id = negator.post_id AND head.pos = heads[negator.pos + 1]
WHERE negator.word IN ('не', 'нет', 'ни', 'никогда') AND head.word <> '#'
GROUP BY ALL
