SELECT term, count(DISTINCT (post_id, copy_no)) FILTER (sentiment = 'negative') AS negative_posts,
       count(DISTINCT (post_id, copy_no)) FILTER (sentiment = 'positive') AS positive_posts,
       ((negative_posts + 1) / (SELECT count(*) + 2 FROM scored_posts WHERE sentiment = 'negative'))
           / ((positive_posts + 1) / (SELECT count(*) + 2 FROM scored_posts WHERE sentiment = 'positive')) AS ratio
FROM history_terms GROUP BY term HAVING negative_posts + positive_posts >= 5
