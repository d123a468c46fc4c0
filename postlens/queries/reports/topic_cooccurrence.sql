SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) FILTER (a.flag > 0 AND b.flag > 0) AS posts,
       count(*) FILTER (a.flag > 0 AND b.flag > 0 AND a.sentiment = 'negative') AS negative,
       posts * count(*) / nullif(count(*) FILTER (a.flag > 0) * count(*) FILTER (b.flag > 0), 0) AS lift
FROM history_flags AS a JOIN history_flags AS b USING (post_id, copy_no)
WHERE a.topic < b.topic GROUP BY a.topic, b.topic
