SELECT concat_ws(',', if(grouping(brand) = 0, 'brand', NULL), if(grouping(source) = 0, 'source', NULL),
                 if(grouping(month) = 0, 'month', NULL), if(grouping(sentiment) = 0, 'sentiment', NULL)) AS grouped_by,
       brand, source, month, sentiment, count(*) AS posts, sum(length(processed_text))::BIGINT AS total_length,
       coalesce(sum(COLUMNS('^topic_.*')), 0)::BIGINT AS '\0'
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM scored_posts)
GROUP BY CUBE (brand, source, month, sentiment) HAVING posts > 0
