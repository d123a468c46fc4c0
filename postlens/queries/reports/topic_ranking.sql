WITH sums AS (
    SELECT view_name, coalesce(sum(COLUMNS('^topic_.*')), 0)::BIGINT AS '\0'
    FROM saved_views LEFT JOIN view_rows USING (view_name) LEFT JOIN history_rows USING (post_id, copy_no)
    GROUP BY view_name)
SELECT view_name, upper(flag) AS topic, posts,
       row_number() OVER (PARTITION BY view_name ORDER BY posts DESC, upper(flag))::INT AS place
FROM sums UNPIVOT (posts FOR flag IN (COLUMNS('^topic_')))
