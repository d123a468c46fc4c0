SELECT post_id, processed_text FROM scored_posts
WHERE regexp_matches(processed_text, 'NEG_[\pL\pM\pN_]+ть($|[^\pL\pM\pN_])')
