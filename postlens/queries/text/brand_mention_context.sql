SELECT mention.canonical, near.term, count(*) AS pairs, count(DISTINCT post_id) AS posts,
       row_number() OVER (PARTITION BY mention.canonical ORDER BY pairs DESC, near.term)::INT AS place
FROM analysed_tokens AS mention JOIN analysed_tokens AS near USING (post_id)
WHERE mention.canonical IS NOT NULL AND near.term IS NOT NULL AND abs(near.pos - mention.pos) <= 5
GROUP BY mention.canonical, near.term
QUALIFY place <= 20
