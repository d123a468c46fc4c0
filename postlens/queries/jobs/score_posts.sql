SELECT post_id, replace(string_split(file_name, 'prepared_site_')[-1], '.parquet', '') AS brand, date, source,
       coalesce(processed_text, '') AS processed_text, sentiment, sentiment_confidence
FROM prepared_posts JOIN sentiment_label USING (post_id)
