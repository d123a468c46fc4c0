SELECT topic, sum(flag)::BIGINT AS posts FROM history_flags GROUP BY topic
