WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY mentioned) AS total
    FROM (SELECT DISTINCT post_id, mentioned FROM tagged_mentions))
SELECT a.mentioned AS brand_a, b.mentioned AS brand_b, count(*) AS posts, posts / (a.total + b.total - posts) AS overlap
FROM named AS a JOIN named AS b USING (post_id)
WHERE a.mentioned < b.mentioned GROUP BY a.mentioned, b.mentioned, a.total, b.total
