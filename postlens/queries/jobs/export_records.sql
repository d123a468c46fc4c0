-- Every non-empty CSV record of every file as a list of cells; record 0 is the header.
WITH lines AS (
    SELECT file_path,
           list_filter(
               list_transform(
                   regexp_extract_all(regexp_replace(content, '^\x{feff}', ''), '(?:"[^"]*"|[^"\n])+'),
                   lambda line: regexp_replace(line, '\r$', '')),
               lambda line: line <> '') AS records
    FROM export_files),
records AS (SELECT file_path, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record FROM lines)
SELECT file_path, record_no,
       list_transform(
           regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
           lambda cell: nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')) AS cells
FROM records
