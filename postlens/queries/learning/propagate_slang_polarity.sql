WITH RECURSIVE links AS (
    SELECT term, neighbour, count(*) AS weight
    FROM (SELECT unnest([first_term, second_term]) AS term, unnest([second_term, first_term]) AS neighbour
          FROM term_neighbours WHERE first_term <> second_term)
    GROUP BY ALL),
seeds AS (
    SELECT DISTINCT term, CASE WHEN term IN (SELECT term FROM lexicon WHERE kind = 'slang_pos') THEN 1
                               WHEN term IN (SELECT term FROM lexicon WHERE kind = 'slang_neg') THEN 0 END AS fixed
    FROM links),
steps AS (
    SELECT 0 AS step, term, fixed, coalesce(fixed, 0.5)::DOUBLE AS polarity FROM seeds
    UNION ALL
    SELECT step + 1, links.term, seeds.fixed, coalesce(seeds.fixed, sum(weight * polarity) / sum(weight))
    FROM steps JOIN links ON neighbour = steps.term JOIN seeds ON seeds.term = links.term
    WHERE step < 10 GROUP BY step, links.term, seeds.fixed)
SELECT term, fixed IS NOT NULL AS anchor, polarity FROM steps WHERE step = 10
