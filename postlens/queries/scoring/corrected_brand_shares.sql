WITH errors AS (
    SELECT brand, class, (sentiment = class)::INT AS predicted, (label = class)::INT - predicted AS error
    FROM score_posts LEFT JOIN sentiment_labels USING (post_id),
         (SELECT unnest(['positive', 'neutral', 'negative']) AS class))
SELECT brand, class AS sentiment, count(*) AS posts, count(error) AS judged, avg(predicted) AS model_share,
       model_share + avg(error) AS corrected_share,
       1.96 * sqrt((1 - judged / posts) * var_samp(error) / judged) AS margin
FROM errors GROUP BY brand, class
