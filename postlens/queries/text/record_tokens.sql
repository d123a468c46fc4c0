SELECT *, word <> '#' AND coalesce(
              lag(word) OVER (PARTITION BY feed, post_id ORDER BY pos) IN ('не', 'нет', 'ни', 'никогда'), false) AS negated
FROM (SELECT feed, post_id, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS word FROM cleaned_records)
