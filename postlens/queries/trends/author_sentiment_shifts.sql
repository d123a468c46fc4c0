WITH steps AS (
    SELECT *, lag(sentiment) OVER (PARTITION BY brand, author_id ORDER BY date, post_id) AS from_sentiment
    FROM distinct_posts WHERE date IS NOT NULL AND author_id IS NOT NULL)
SELECT brand, from_sentiment, sentiment AS to_sentiment, count(*) AS shifts, count(DISTINCT author_id) AS authors
FROM steps WHERE from_sentiment IS NOT NULL GROUP BY ALL
