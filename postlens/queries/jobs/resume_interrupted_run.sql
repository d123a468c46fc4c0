SELECT brand, count(*) AS posts, count(DISTINCT post_id) AS distinct_posts, sum(text_length)::BIGINT AS total_length,
       count(*) FILTER (topics_str <> '') AS topic_posts, count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'neutral') AS neutral, count(*) FILTER (sentiment = 'negative') AS negative
FROM enrich_raw_posts GROUP BY brand
