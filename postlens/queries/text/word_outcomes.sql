-- The term and tags of every distinct word, both plain and negated.
WITH forms AS (
    SELECT word, canonical,
           CASE WHEN canonical IS NULL AND length(word) >= 3
                     AND word NOT IN (SELECT term FROM lexicon WHERE kind = 'stop_word')
                THEN array_to_string(list_filter(
                    string_split(word, ''),
                    lambda letter, i: NOT (letter = word[i - 1] AND letter IN (word[i - 2], word[i + 1]))), '')
           END AS form
    FROM (SELECT DISTINCT word FROM record_tokens) LEFT JOIN brand_aliases ON word = alias),
terms AS (
    SELECT forms.*, coalesce(lemma, form) AS lemma, negated, if(negated, 'NEG_', '') || coalesce(lemma, form) AS term
    FROM (SELECT *, unnest([false, true]) AS negated FROM forms) AS forms LEFT JOIN lemmas ON form = lemmas.word)
SELECT word, negated, canonical, form, lemma, term,
       list_filter([
           if(word = '#', 'TAG_HASHTAG', 'TAG_BRAND_' || canonical),
           if(form <> word, 'TAG_ELONGATED', NULL),
           CASE WHEN 'slang_pos' IN kinds THEN 'TAG_SLANG_POS' WHEN 'slang_neg' IN kinds THEN 'TAG_SLANG_NEG' END,
           if('profanity' IN kinds, 'TAG_PROFANITY', NULL)], lambda tag: tag IS NOT NULL) AS tags
FROM terms LEFT JOIN (SELECT term, list(kind) AS kinds FROM lexicon GROUP BY term) USING (term)
