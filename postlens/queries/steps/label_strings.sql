SELECT post_id, coalesce(array_to_string(tags, ','), '') AS tags_str,
       concat_ws(',', if(topic_chatbot > 0, 'TOPIC_CHATBOT', NULL),
                 if(topic_personalization > 0, 'TOPIC_PERSONALIZATION', NULL),
                 if(topic_pricing > 0, 'TOPIC_PRICING', NULL),
                 if(topic_suggestions > 0, 'TOPIC_SUGGESTIONS', NULL),
                 if(topic_delivery_time > 0, 'TOPIC_DELIVERY_TIME', NULL)) AS topics_str
FROM prepared_posts
