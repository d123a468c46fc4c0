WITH counts AS (
    SELECT row_number() OVER (ORDER BY record) AS post_id,
           TRY_CAST(regexp_extract(rating, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS rating,
           TRY_CAST(regexp_extract(comments, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS comments
    FROM read_csv_exports AS record),
labelled AS (
    SELECT post_id, brand, unnest(['ALL'] || topics) AS topic, sentiment FROM scored_records WHERE feed = 'export')
SELECT brand, topic, sentiment, count(*) AS posts, count(rating) AS rated, sum(rating)::BIGINT AS total_rating,
       median(rating::DOUBLE) AS median_rating, sum(comments)::BIGINT AS total_comments
FROM labelled JOIN counts USING (post_id) GROUP BY ALL
