SELECT post_id, file_name, replace(string_split(file_name, 'prepared_site_')[-1], '.parquet', '') AS brand,
       processed_text
FROM prepared_posts
