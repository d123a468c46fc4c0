WITH complaints AS (
    SELECT brand, topic, date,
           date > lag(date) OVER (PARTITION BY brand, topic ORDER BY date) + INTERVAL 60 MINUTES AS opens
    FROM history_flags WHERE flag > 0 AND sentiment = 'negative' AND date IS NOT NULL)
SELECT brand, topic, min(date) AS started, max(date) AS ended, count(*) AS posts
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY brand, topic ORDER BY date) AS burst FROM complaints)
GROUP BY brand, topic, burst
