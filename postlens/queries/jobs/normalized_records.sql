SELECT feed, post_id, file_path, brand, story_id, source,
       CASE WHEN regexp_full_match(trim(date), '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN TRY_CAST(trim(date) AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(trim(date), '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
                THEN TRY_CAST(trim(date) AS TIMESTAMP)
            WHEN regexp_full_match(trim(date), '\d\d\.\d\d\.\d{4} \d\d:\d\d')
                THEN try_strptime(trim(date), '%d.%m.%Y %H:%M')
       END AS date,
       coalesce(title, '') || ' ' || coalesce(post_text, '') AS combined_text
FROM scraped_records
