WITH weekly AS (
    SELECT date_trunc('week', date)::DATE AS week, term, count(DISTINCT post_id) AS posts
    FROM history_terms WHERE date IS NOT NULL GROUP BY ALL)
SELECT now.*, coalesce(earlier.posts, 0) AS previous_posts, (now.posts + 1) / (previous_posts + 1) AS growth,
       row_number() OVER (PARTITION BY now.week ORDER BY growth DESC, now.posts DESC, now.term)::INT AS place
FROM weekly AS now LEFT JOIN weekly AS earlier ON earlier.term = now.term AND earlier.week = now.week - 7
WHERE now.posts >= 3 AND now.posts > previous_posts QUALIFY place <= 10
