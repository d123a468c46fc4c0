SELECT post_id, copy_no, brand, sentiment, tag[11:] AS mentioned
FROM (SELECT *, unnest(tags) AS tag FROM history_rows) WHERE starts_with(tag, 'TAG_BRAND_')
