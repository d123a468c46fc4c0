SELECT post_id, regexp_replace(text, '[^а-яё# ]', ' ', 'g') AS text FROM strip_urls
