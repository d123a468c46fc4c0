-- The words for which guess_unknown_lemmas gives a guess. The guesses themselves come from a learnt model.
WITH entries AS (
    SELECT word, coalesce(list_sum([greatest(unicode(letter), 0) FOR letter IN string_split(word[:3], '')]), 0) % 5 = 0
               AS held_out
    FROM lemmas)
SELECT word, CASE WHEN held_out THEN 'held_out' WHEN NOT held_out THEN 'dictionary' ELSE 'unknown' END AS origin,
       coalesce(occurrences, 0) AS occurrences
FROM lemma_vocabulary FULL JOIN entries USING (word) WHERE occurrences IS NOT NULL OR held_out
