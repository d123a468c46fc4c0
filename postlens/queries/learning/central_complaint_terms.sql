WITH RECURSIVE links AS (
    SELECT brand, term, neighbour, count(*) AS weight
    FROM (SELECT brand, unnest([first_term, second_term]) AS term, unnest([second_term, first_term]) AS neighbour
          FROM term_neighbours WHERE first_term <> second_term AND sentiment = 'negative')
    GROUP BY ALL),
nodes AS (
    SELECT brand, term, sum(weight)::BIGINT AS strength, count(*) OVER (PARTITION BY brand) AS n
    FROM links GROUP BY brand, term),
steps AS (
    SELECT 0 AS step, brand, term, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, brand, neighbour, steps.n, 0.15 / steps.n + 0.85 * sum(score * weight / strength)
    FROM steps JOIN nodes USING (brand, term) JOIN links USING (brand, term)
    WHERE step < 20 GROUP BY step, brand, neighbour, steps.n)
SELECT brand, term, strength, score FROM steps JOIN nodes USING (brand, term) WHERE step = 20
