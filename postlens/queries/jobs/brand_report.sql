WITH selected AS (
    FROM scored_posts
    WHERE date BETWEEN '2024-02-01' AND '2024-05-31' AND (topic_pricing > 0 OR topic_delivery_time > 0)),
headline AS (
    SELECT count(*)::DOUBLE AS posts, floor(avg(length(processed_text))) AS avg_length,
           avg((sentiment = 'positive')::INT) AS positive_share, avg((sentiment = 'negative')::INT) AS negative_share
    FROM selected),
topics AS (SELECT coalesce(sum(COLUMNS('^topic_.*')), 0)::DOUBLE AS '\0' FROM selected)
SELECT 'kpi' AS section, item, NULL::DATE AS day, value
FROM headline UNPIVOT INCLUDE NULLS (value FOR item IN (COLUMNS(*)))
UNION ALL SELECT 'sentiment', sentiment, NULL, count(*) FROM selected GROUP BY sentiment
UNION ALL SELECT 'daily', sentiment, date::DATE, count(*) FROM selected GROUP BY sentiment, date::DATE
UNION ALL SELECT 'topic', upper(item), NULL, value FROM topics UNPIVOT (value FOR item IN (COLUMNS(*)))
