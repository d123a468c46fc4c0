-- The scored history with its terms as a list. Copies of a post are told apart by copy_no.
SELECT *, regexp_extract_all(processed_text, '[^ ]+') AS terms, row_number() OVER (PARTITION BY post_id) AS copy_no
FROM scored_posts
