WITH selected AS (
    SELECT view_name, history_rows.*
    FROM saved_views LEFT JOIN view_rows USING (view_name) LEFT JOIN history_rows USING (post_id, copy_no)),
headline AS (
    SELECT view_name, posts::DOUBLE AS posts, avg_length::DOUBLE AS avg_length, positive_share, negative_share
    FROM saved_view_kpis),
numbers AS (
    SELECT view_name, 'kpi' AS section, item, NULL::DATE AS day, value
    FROM headline UNPIVOT INCLUDE NULLS (value FOR item IN (posts, avg_length, positive_share, negative_share))
    UNION ALL SELECT view_name, 'sentiment', sentiment, NULL, count(*) FROM selected
        WHERE sentiment IS NOT NULL GROUP BY view_name, sentiment
    UNION ALL SELECT view_name, 'daily', sentiment, date::DATE, count(*) FROM selected
        WHERE date IS NOT NULL GROUP BY view_name, sentiment, date::DATE
    UNION ALL SELECT view_name, 'topic', topic, NULL, posts FROM topic_ranking)
SELECT numbers.*, coalesce(search_pattern, '') = '' AS from_summary FROM numbers JOIN saved_views USING (view_name)
