SELECT sentiment, tag, count(DISTINCT (post_id, copy_no)) AS posts, count(*) AS occurrences, posts / total AS share
FROM (SELECT *, count(*) OVER (PARTITION BY sentiment) AS total, unnest(tags) AS tag FROM history_rows)
WHERE tag IS NOT NULL GROUP BY sentiment, tag, total
