SELECT brand, time_bucket(INTERVAL 6 HOURS, date) AS period_start, count(*) AS posts,
       count(*) FILTER (sentiment = 'negative') AS negative
FROM distinct_posts WHERE date IS NOT NULL
GROUP BY brand, period_start HAVING negative >= 3 AND 5 * negative >= 3 * posts
