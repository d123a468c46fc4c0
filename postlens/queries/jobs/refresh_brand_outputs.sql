WITH posts AS (
    SELECT post_id, brand, scraped_at, processed_text, topics_str
    FROM raw_posts JOIN normalize_posts USING (post_id) JOIN analyze_text USING (post_id)),
second_run AS (FROM posts WHERE scraped_at >= '2024-09-01' AND brand < 'k')
SELECT post_id, brand, 2 AS run_no, processed_text, topics_str FROM second_run
UNION ALL
SELECT post_id, brand, 1, processed_text, topics_str
FROM posts ANTI JOIN second_run USING (brand) WHERE scraped_at < '2024-10-01'
