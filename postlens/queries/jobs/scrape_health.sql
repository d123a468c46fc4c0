WITH shared AS (
    SELECT story_id FROM raw_posts JOIN normalize_posts USING (post_id) GROUP BY ALL HAVING count(DISTINCT brand) > 1)
SELECT brand, count(*) AS posts, count(DISTINCT story_id) AS stories,
       count(DISTINCT story_id) FILTER (story_id IN (FROM shared)) AS shared_stories,
       count(*) FILTER (raw.date IS NULL) AS no_date,
       count(*) FILTER (raw.date IS NOT NULL AND parsed.date IS NULL) AS bad_date,
       count(*) FILTER (coalesce(title, '') = '' AND coalesce(post_text, '') = '') AS no_text,
       count(*) FILTER (source IS NULL) AS no_source,
       count(*) FILTER (scraped_at > parsed.date + INTERVAL 48 HOURS) AS late
FROM raw_posts AS raw JOIN normalize_posts AS parsed USING (post_id)
GROUP BY brand
