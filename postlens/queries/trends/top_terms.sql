SELECT brand, sentiment, term, count(DISTINCT (post_id, copy_no)) AS posts, count(*) AS occurrences,
       row_number() OVER (PARTITION BY brand, sentiment ORDER BY posts DESC, term)::INT AS place
FROM history_terms GROUP BY brand, sentiment, term QUALIFY place <= 20
