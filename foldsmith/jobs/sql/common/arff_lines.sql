SELECT file_name, line_no, trim(line, E' \t\r') AS line,
    coalesce(line_no > min(line_no) FILTER (lower(trim(line, E' \t\r')) = '@data')
        OVER (PARTITION BY file_name), false) AS is_data
FROM file_lines
WHERE ends_with(file_name, '.arff')
