SELECT brand, sentiment, count(*) AS posts, floor(avg(length(processed_text)))::BIGINT AS avg_length,
       min(date) AS first_date, max(date) AS last_date, sum(COLUMNS('^topic_.*'))::BIGINT AS '\0'
FROM scored_records WHERE feed = 'export' GROUP BY brand, sentiment
