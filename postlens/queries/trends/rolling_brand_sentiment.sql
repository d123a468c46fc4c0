WITH days AS (
    SELECT brand, unnest(generate_series(min(date)::DATE, max(date)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM scored_posts GROUP BY brand)
SELECT days.brand, day, count(*) FILTER (date::DATE = day) AS posts, count(date) AS posts_7d,
       (count(*) FILTER (sentiment = 'positive') - count(*) FILTER (sentiment = 'negative'))
           / nullif(posts_7d, 0) AS net_7d
FROM days LEFT JOIN scored_posts AS post ON post.brand = days.brand AND date::DATE BETWEEN day - 6 AND day
GROUP BY days.brand, day
