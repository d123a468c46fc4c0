WITH hits AS (SELECT *, regexp_extract_all(processed_text, '(NEG_)?(тариф|купон)[а-яё]*') AS found FROM scored_posts)
SELECT post_id, brand, date, sentiment, len(found) AS matches, found[1] AS first_match,
       processed_text[greatest(strpos(processed_text, found[1]) - 30, 1)
                      : strpos(processed_text, found[1]) + length(found[1]) + 29] AS snippet
FROM hits WHERE len(found) > 0
