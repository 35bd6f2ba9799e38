-- with: csv_rows
SELECT file_name, line_no, malformed, if(malformed, NULL, fields) AS fields
FROM csv_rows
WHERE NOT is_header
