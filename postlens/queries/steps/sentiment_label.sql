SELECT post_id,
       CASE greatest(score_pos, score_neu, score_neg)
           WHEN score_pos THEN 'positive' WHEN score_neu THEN 'neutral' ELSE 'negative' END AS sentiment,
       round(greatest(score_pos, score_neu, score_neg), 4) AS sentiment_confidence
FROM blend_scores
