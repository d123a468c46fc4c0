WITH entries AS (
    SELECT kind AS list_name, term AS entry FROM lexicon WHERE kind IN ('slang_pos', 'slang_neg', 'profanity')
    UNION SELECT topic, keyword FROM topic_keywords),
terms AS (SELECT term, count(*) AS hits, count(DISTINCT post_id) AS posts FROM analysed_tokens GROUP BY term)
SELECT list_name, entry, coalesce(plain.hits, 0) AS hits, coalesce(plain.posts, 0) AS posts,
       coalesce(negated.hits, 0) AS negated_hits
FROM entries LEFT JOIN terms AS plain ON plain.term = entry LEFT JOIN terms AS negated ON negated.term = 'NEG_' || entry
UNION ALL
SELECT 'brand_alias', alias, count(post_id), count(DISTINCT post_id), 0
FROM brand_aliases LEFT JOIN tokenize_posts ON word = alias GROUP BY alias
