-- DuckDB's edit distance counts bytes, so Cyrillic letters are first mapped to single bytes.
WITH words AS (
    SELECT word, count(*) AS occurrences, count(DISTINCT post_id) AS posts,
           translate(word, 'абвгдеёжзийклмнопрстуфхцчшщъыьэюя', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ<=>{|}~') AS narrow_word
    FROM tokenize_posts
    WHERE length(word) >= 5 AND word NOT IN (SELECT alias FROM brand_aliases UNION SELECT word FROM lemmas)
    GROUP BY word),
aliases AS (
    SELECT *, translate(alias, 'абвгдеёжзийклмнопрстуфхцчшщъыьэюя', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ<=>{|}~') AS narrow_alias
    FROM brand_aliases WHERE length(alias) >= 5)
SELECT word, alias, canonical, occurrences, posts FROM words JOIN aliases ON levenshtein(narrow_word, narrow_alias) = 1
