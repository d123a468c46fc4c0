SELECT post_id, brand, date, source, processed_text, tags_str, topics_str, length(processed_text) AS text_length,
       sentiment, sentiment_confidence
FROM scored_records WHERE feed = 'loaded'
