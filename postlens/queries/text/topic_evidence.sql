WITH keywords AS (SELECT DISTINCT topic, keyword FROM topic_keywords)
SELECT post_id, topic, count(*) FILTER (term = keyword) AS hits, count(*) FILTER (term <> keyword) AS negated_hits,
       coalesce(string_agg(DISTINCT keyword, ',' ORDER BY keyword) FILTER (term = keyword), '') AS keywords,
       min(pos) FILTER (term = keyword) AS first_pos
FROM analysed_tokens JOIN (SELECT *, unnest([keyword, 'NEG_' || keyword]) AS term FROM keywords) USING (term)
GROUP BY post_id, topic
