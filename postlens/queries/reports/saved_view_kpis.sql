SELECT view_name, count(post_id) AS posts, count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'neutral') AS neutral, count(*) FILTER (sentiment = 'negative') AS negative,
       floor(avg(length(processed_text)))::BIGINT AS avg_length,
       positive / nullif(posts, 0) AS positive_share, negative / nullif(posts, 0) AS negative_share
FROM saved_views LEFT JOIN view_rows USING (view_name) GROUP BY view_name
