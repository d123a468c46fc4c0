-- Terms, tags and topics per record: with next-word negation, and again with syntactic negation if it has a tree.
WITH readings AS (
    SELECT feed, post_id, false AS parsed FROM scraped_records
    UNION ALL SELECT 'loaded', post_id, true FROM raw_posts JOIN post_parses USING (post_id)),
marked AS (
    SELECT feed, post_id, parsed, pos, word, if(parsed, negators IS NOT NULL, negated) AS negated
    FROM readings JOIN record_tokens USING (feed, post_id) LEFT JOIN negation_by_parse USING (post_id, pos, word)),
tokens AS (FROM marked JOIN word_outcomes USING (word, negated)),
texts AS (
    SELECT feed, post_id, parsed, string_agg(term, ' ' ORDER BY pos) AS text, flatten(list(tags ORDER BY pos)) AS tags
    FROM tokens GROUP BY ALL),
topics AS (
    SELECT feed, post_id, parsed, list(topic ORDER BY place, topic) AS topics
    FROM (SELECT DISTINCT feed, post_id, parsed, topic FROM tokens JOIN topic_keywords ON term = keyword)
    JOIN (SELECT topic, min(topic_ord) AS place FROM topic_keywords GROUP BY topic) USING (topic)
    GROUP BY ALL)
SELECT feed, post_id, parsed, coalesce(text, '') AS processed_text,
       list_where(
           ['TAG_EMO_POS', 'TAG_EMO_NEG', 'TAG_SARCASM', 'TAG_EXCLAM_STRONG', 'TAG_QUESTION_STRONG', 'TAG_LAUGHTER'],
           [emo_pos, emo_neg, sarcasm, exclam_strong, question_strong, laughter]) || coalesce(tags, []) AS tags,
       coalesce(topics, []) AS topics
FROM readings JOIN record_signals USING (feed, post_id)
LEFT JOIN texts USING (feed, post_id, parsed) LEFT JOIN topics USING (feed, post_id, parsed)
