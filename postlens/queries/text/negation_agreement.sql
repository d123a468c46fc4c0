SELECT token.word AS negator, count(*) AS uses, count(*) FILTER (head.pos = token.pos + 1) AS next_token,
       count(*) FILTER (head.pos > token.pos + 1) AS later_token,
       count(*) FILTER (head.pos < token.pos) AS earlier_token, count(*) FILTER (head.pos = token.pos) AS itself,
       next_token / uses AS agreement
FROM tokenize_posts AS token JOIN post_parses USING (post_id)
JOIN tokenize_posts AS head ON head.post_id = token.post_id AND head.pos = heads[token.pos + 1]
WHERE token.word IN ('не', 'нет', 'ни', 'никогда') GROUP BY token.word
