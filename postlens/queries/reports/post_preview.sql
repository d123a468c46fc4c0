SELECT row_number() OVER (ORDER BY post_id)::INT AS place, post_id, date, sentiment, combined_text
FROM scored_posts WHERE sentiment = 'negative' AND (topic_delivery_time > 0 OR topic_chatbot > 0)
QUALIFY place <= 100
