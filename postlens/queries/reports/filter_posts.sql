SELECT view_name, post_id FROM view_rows
