SELECT sentiment, count(*) AS posts FROM scored_posts GROUP BY sentiment
