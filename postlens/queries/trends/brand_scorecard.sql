SELECT brand, count(*) AS posts, count(DISTINCT author_id) AS authors,
       count(*) FILTER (sentiment = 'positive') / posts AS positive_share,
       count(*) FILTER (sentiment = 'negative') / posts AS negative_share,
       (count(*) FILTER (sentiment = 'positive') - count(*) FILTER (sentiment = 'negative')) / posts AS net_sentiment,
       avg(sentiment_confidence) AS avg_confidence, rank() OVER (ORDER BY net_sentiment DESC)::INT AS net_rank
FROM scored_posts GROUP BY brand
