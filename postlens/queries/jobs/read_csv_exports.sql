SELECT file_path, replace(string_split(file_path, 'site_posts_')[-1], '.csv', '') AS brand,
       cell['story_id'] AS story_id, cell['date'] AS date, cell['title'] AS title, cell['post_text'] AS post_text,
       cell['source'] AS source, cell['rating'] AS rating, cell['comments'] AS comments
FROM good_export_records
