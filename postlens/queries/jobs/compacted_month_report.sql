SELECT date::DATE AS day, sentiment, count(*) AS posts
FROM scored_posts WHERE date >= '2024-03-01' AND date < '2024-04-01' GROUP BY day, sentiment
