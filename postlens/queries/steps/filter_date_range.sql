SELECT post_id, date FROM scored_posts WHERE date >= '2024-03-01' AND date < '2024-04-01'
