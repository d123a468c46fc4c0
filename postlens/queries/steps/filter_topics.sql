SELECT post_id, topic_pricing, topic_chatbot FROM scored_posts WHERE topic_pricing > 0 OR topic_chatbot > 0
