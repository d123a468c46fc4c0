SELECT sentiment, least(round(sentiment_confidence * 10000)::INT // 1000, 9) AS band, count(*) AS posts,
       count(*) FILTER (label = sentiment) AS correct, correct / posts AS accuracy,
       avg(sentiment_confidence) AS avg_confidence
FROM score_posts JOIN sentiment_labels USING (post_id) WHERE label IS NOT NULL GROUP BY sentiment, band
