SELECT file_path, record_no, cell['date'] AS date, cell['title'] AS title, cell['post_text'] AS post_text
FROM good_export_records
