SELECT brand, count(*) AS posts, floor(avg(length(processed_text)))::BIGINT AS avg_length,
       avg((sentiment = 'positive')::INT) AS positive_share, avg((sentiment = 'negative')::INT) AS negative_share,
       max(date) AS last_date
FROM distinct_posts GROUP BY brand
