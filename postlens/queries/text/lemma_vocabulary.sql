SELECT form AS word, any_value(lemma) AS lemma, form IN (SELECT word FROM lemmas) AS known, count(*) AS occurrences,
       count(*) FILTER (token.word <> form) AS stretched, count(DISTINCT post_id) AS posts
FROM analysed_tokens AS token WHERE form IS NOT NULL GROUP BY form
