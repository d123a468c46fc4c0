WITH found AS (
    SELECT feed, post_id, list(kind) AS kinds
    FROM cleaned_records JOIN lexicon ON contains(lowered, term)
    WHERE kind = 'sarcasm' OR (kind LIKE 'emoji%' AND length(term) = 1)
    GROUP BY ALL)
SELECT feed, post_id,
       list_contains(coalesce(kinds, []), 'emoji_pos') AS emo_pos,
       list_contains(coalesce(kinds, []), 'emoji_neg') AS emo_neg,
       list_contains(coalesce(kinds, []), 'sarcasm') AND contains(lowered, '!') AS sarcasm,
       contains(lowered, '!!') AS exclam_strong,
       contains(lowered, '??') AS question_strong,
       regexp_matches(lowered, 'хии|х[ае]х[ае]|(^|[^\pL\pN_])а?х[ае]?а?х') AS laughter
FROM cleaned_records LEFT JOIN found USING (feed, post_id)
