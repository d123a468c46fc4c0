SELECT avg((sentiment = 'positive')::INT) AS positive_share, avg((sentiment = 'negative')::INT) AS negative_share
FROM scored_posts
