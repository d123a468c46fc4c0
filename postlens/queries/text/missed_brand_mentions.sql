WITH words AS (
    SELECT post_id, generate_subscripts(runs, 1) AS pos, unnest(runs) AS word
    FROM (SELECT post_id, regexp_extract_all(cleaned, '[a-zа-яё]+') AS runs FROM cleaned_records WHERE feed = 'loaded')),
posts AS (
    SELECT post_id, list(word ORDER BY pos) AS written, list(coalesce(lemma, word) ORDER BY pos) AS normal
    FROM words LEFT JOIN lemmas USING (word) GROUP BY post_id),
aliases AS (SELECT canonical, regexp_extract_all(alias, '[^ ]+') AS pieces FROM brand_aliases),
found AS (
    SELECT DISTINCT canonical, post_id, true AS found
    FROM posts JOIN aliases ON pieces[1] IN written OR pieces[1] IN normal
    WHERE list_bool_or(list_transform(range(len(written) - len(pieces) + 1), lambda start: list_bool_and(
        list_transform(pieces, lambda piece, i: piece IN (written[start + i], normal[start + i])))))),
tagged AS (SELECT DISTINCT canonical, post_id, true AS tagged FROM tokenize_posts JOIN brand_aliases ON word = alias)
SELECT canonical, count(tagged) AS tagged_posts, count(found) AS found_posts,
       count(found) FILTER (tagged IS NULL) AS missed_posts
FROM (SELECT DISTINCT canonical FROM brand_aliases)
LEFT JOIN (FROM tagged FULL JOIN found USING (canonical, post_id)) USING (canonical)
GROUP BY canonical
