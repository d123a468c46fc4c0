WITH days AS (
    SELECT brand, date::DATE AS day, count(*) AS negative
    FROM scored_posts WHERE sentiment = 'negative' AND date IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT now.*, coalesce(sum(past.negative), 0) AS earlier
    FROM days AS now LEFT JOIN days AS past ON past.brand = now.brand AND past.day BETWEEN now.day - 28 AND now.day - 1
    GROUP BY ALL),
topics AS (
    SELECT brand, date::DATE AS day, topic FROM history_flags WHERE sentiment = 'negative' AND flag > 0
    GROUP BY brand, day, topic QUALIFY row_number() OVER (PARTITION BY brand, day ORDER BY count(*) DESC, topic) = 1)
SELECT brand, day, negative, earlier / 28 AS baseline, topic AS top_topic
FROM compared LEFT JOIN topics USING (brand, day) WHERE negative >= 3 AND 7 * negative > earlier
