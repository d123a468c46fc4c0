SELECT *, array_to_string(tags, ',') AS tags_str, array_to_string(topics, ',') AS topics_str,
       ('TOPIC_CHATBOT' IN topics)::BIGINT AS topic_chatbot,
       ('TOPIC_PERSONALIZATION' IN topics)::BIGINT AS topic_personalization,
       ('TOPIC_PRICING' IN topics)::BIGINT AS topic_pricing,
       ('TOPIC_SUGGESTIONS' IN topics)::BIGINT AS topic_suggestions,
       ('TOPIC_DELIVERY_TIME' IN topics)::BIGINT AS topic_delivery_time
FROM normalized_records JOIN assembled_records USING (feed, post_id) WHERE NOT parsed
