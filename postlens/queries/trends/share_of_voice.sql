WITH shares AS (
    SELECT date_trunc('week', date)::DATE AS week, brand, count(*) AS posts,
           posts / sum(posts) OVER (PARTITION BY week) AS share
    FROM scored_posts WHERE date IS NOT NULL GROUP BY week, brand)
SELECT now.*, if(now.week - 7 IN (SELECT week FROM shares), coalesce(earlier.share, 0), NULL) AS previous_share
FROM shares AS now LEFT JOIN shares AS earlier ON earlier.brand = now.brand AND earlier.week = now.week - 7
