-- Loaded posts and export records in one table, so that the text rules are stated once for both.
SELECT 'loaded' AS feed, post_id, NULL AS file_path,
       replace(string_split(file_name, 'site_posts_')[-1], '.csv', '') AS brand,
       story_id::VARCHAR AS story_id, source, date, title, post_text
FROM raw_posts
UNION ALL
SELECT 'export', row_number() OVER (ORDER BY record), file_path, brand, story_id, source, date, title, post_text
FROM read_csv_exports AS record
