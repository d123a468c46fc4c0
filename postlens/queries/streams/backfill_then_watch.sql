SELECT file_path, if(arrived_at < '2024-10-01', 'backfill', 'watch') AS phase, brand, story_id, date, processed_text,
       topics_str, sentiment, sentiment_confidence
FROM scored_records JOIN export_files USING (file_path)
