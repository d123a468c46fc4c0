SELECT post_id, copy_no, brand, sentiment, date, unnest(terms) AS term FROM history_rows
