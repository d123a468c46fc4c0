SELECT view_name, post_id, sentiment FROM view_rows JOIN saved_views USING (view_name) WHERE search_pattern <> ''
