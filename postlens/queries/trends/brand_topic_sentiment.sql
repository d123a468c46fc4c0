SELECT brand, topic, count(*) AS posts, count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'negative') AS negative, negative / posts AS negative_share,
       sum(negative) OVER peers / sum(posts) OVER peers AS peer_negative_share
FROM history_flags WHERE flag > 0 GROUP BY brand, topic
WINDOW peers AS (PARTITION BY topic ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
