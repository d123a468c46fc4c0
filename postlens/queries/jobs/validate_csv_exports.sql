WITH files AS (
    SELECT file_path, cells AS header,
           list_filter(['date', 'title', 'post_text'], lambda name: NOT list_contains(cells, name)) AS lacking,
           CASE WHEN NOT regexp_matches(file_path, '(^|/)site_posts_[^/]*\.csv$') THEN 'ignored'
                WHEN cells IS NULL THEN 'empty'
                WHEN len(lacking) > 0 THEN 'missing_columns'
                ELSE 'ok' END AS status
    FROM export_files LEFT JOIN (FROM export_records WHERE record_no = 0) USING (file_path))
SELECT file_path, status,
       any_value(if(status = 'missing_columns', array_to_string(lacking, ','), '')) AS missing,
       if(status = 'ok', count(*) FILTER (len(cells) = len(header)), NULL) AS good_records,
       if(status = 'ok', count(*) FILTER (len(cells) <> len(header)), NULL) AS bad_records
FROM files LEFT JOIN (FROM export_records WHERE record_no > 0) USING (file_path)
GROUP BY file_path, status
