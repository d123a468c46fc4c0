SELECT brand, mentioned, count(*) AS mentions, count(DISTINCT (post_id, copy_no)) AS posts,
       count(DISTINCT (post_id, copy_no)) FILTER (sentiment = 'positive') AS positive,
       count(DISTINCT (post_id, copy_no)) FILTER (sentiment = 'negative') AS negative
FROM tagged_mentions GROUP BY brand, mentioned
