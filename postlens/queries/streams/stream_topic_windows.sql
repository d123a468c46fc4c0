SELECT time_bucket(INTERVAL 6 HOURS, date) - to_hours(hours) AS window_start, topic, count(*) AS posts,
       count(*) FILTER (sentiment = 'negative') AS negative
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours FROM history_flags WHERE flag > 0 AND date IS NOT NULL)
GROUP BY ALL
