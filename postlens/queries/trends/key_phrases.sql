WITH pairs AS (
    SELECT first_term, second_term, count(*) AS occurrences, count(DISTINCT post_id) AS posts,
           occurrences * sum(occurrences) OVER () AS observed,
           sum(occurrences) OVER (PARTITION BY first_term) * sum(occurrences) OVER (PARTITION BY second_term) AS expected
    FROM term_neighbours GROUP BY first_term, second_term)
SELECT first_term, second_term, occurrences, posts, observed / expected AS lift
FROM pairs WHERE posts >= 3 AND observed >= 5 * expected
