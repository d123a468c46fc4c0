WITH uses AS (
    SELECT brand, post_id, unnest(regexp_extract_all(cleaned, '#([а-яё]+)', 1)) AS hashtag
    FROM cleaned_records WHERE feed = 'loaded')
SELECT brand, hashtag, count(DISTINCT post_id) AS posts, count(*) AS uses,
       row_number() OVER (PARTITION BY brand ORDER BY posts DESC, count(*) DESC, hashtag)::INT AS place
FROM uses GROUP BY brand, hashtag QUALIFY place <= 10
