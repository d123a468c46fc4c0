-- Each row of the history once per topic, with that topic's flag.
SELECT * REPLACE (upper(topic) AS topic, coalesce(flag, 0) AS flag)
FROM history_rows UNPIVOT INCLUDE NULLS (flag FOR topic IN (COLUMNS('^topic_')))
