SELECT brand, regexp_replace(term, '^NEG_', '') AS lemma, count(*) FILTER (starts_with(term, 'NEG_')) AS negated,
       count(*) - negated AS plain, negated / count(*) AS negated_share
FROM history_terms GROUP BY brand, lemma HAVING negated > 0
