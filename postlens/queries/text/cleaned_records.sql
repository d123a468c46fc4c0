-- Each text in lower case, then without links, then as a list of tokens. Unicode keeps the dot of İ.
SELECT feed, post_id, brand, lower(replace(combined_text, 'İ', 'i' || chr(775))) AS lowered,
       regexp_replace(lowered, '(http|www)[^\t-\r\x{85}\pZ]+', ' ', 'g') AS cleaned,
       regexp_extract_all(cleaned, '#|[а-яё]+') AS words
FROM normalized_records
