-- The rows of the history that each saved view keeps.
WITH raised AS (SELECT post_id, list(DISTINCT topic) AS raised FROM history_flags WHERE flag > 0 GROUP BY post_id)
SELECT view_name, post_id, copy_no, sentiment, processed_text
FROM history_rows LEFT JOIN raised USING (post_id) JOIN saved_views
  ON (sentiments IS NULL OR list_contains(sentiments, sentiment))
 AND (coalesce(len(sources), 0) = 0 OR list_contains(sources, source))
 AND (coalesce(len(brands), 0) = 0 OR list_contains(brands, brand))
 AND (coalesce(search_pattern, '') = '' OR try(regexp_matches(processed_text, search_pattern)))
 AND (date_from IS NULL OR date_to IS NULL OR date BETWEEN date_from AND date_to)
 AND (coalesce(len(topics), 0) = 0 OR list_has_any(topics, raised))
