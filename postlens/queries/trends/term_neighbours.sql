-- Every two terms that follow each other in a distinct post.
SELECT post_id, brand, sentiment, unnest(terms[:-2]) AS first_term, unnest(terms[2:]) AS second_term
FROM distinct_posts WHERE len(terms) > 1
