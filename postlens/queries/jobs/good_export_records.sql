-- The records that become posts, with their cells by name.
SELECT file_path, record.record_no, map(header.cells, record.cells) AS cell
FROM export_records AS record
JOIN (FROM export_records WHERE record_no = 0) AS header USING (file_path)
JOIN validate_csv_exports USING (file_path)
WHERE status = 'ok' AND record.record_no > 0 AND len(record.cells) = len(header.cells)
