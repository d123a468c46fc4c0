SELECT date::DATE AS day, sentiment, count(*) AS posts FROM scored_posts WHERE date IS NOT NULL GROUP BY ALL
