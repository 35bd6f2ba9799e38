-- with: csv_rows
SELECT file_name, line_no, is_header, generate_subscripts(fields, 1)::INT AS position,
    unnest(fields) AS text
FROM csv_rows
WHERE NOT malformed
