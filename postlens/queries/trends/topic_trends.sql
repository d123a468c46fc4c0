WITH shares AS (
    SELECT brand, date_trunc('month', date)::DATE AS month, topic, count(*) FILTER (flag > 0) AS posts,
           posts / count(*) AS share
    FROM history_flags WHERE date IS NOT NULL GROUP BY brand, month, topic)
SELECT now.*, earlier.share AS previous_share
FROM shares AS now LEFT JOIN shares AS earlier
  ON earlier.brand = now.brand AND earlier.topic = now.topic AND earlier.month = now.month - INTERVAL 1 MONTH
