WITH stored AS (SELECT DISTINCT post_id, brand, topic, true AS had FROM history_flags WHERE flag > 0),
current AS (SELECT DISTINCT post_id, brand, topic, true AS has FROM history_terms JOIN topic_keywords ON term = keyword)
SELECT brand, topic, count(*) FILTER (had AND has) AS kept, count(*) FILTER (had IS NULL) AS gained,
       count(*) FILTER (has IS NULL) AS lost
FROM stored FULL JOIN current USING (post_id, brand, topic) GROUP BY brand, topic
