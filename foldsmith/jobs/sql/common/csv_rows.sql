WITH split AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') || ',' AS text,
        regexp_extract_all(text, '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS parts,
        if(array_to_string(parts, ',') || ',' = text,
            [nullif(if(p[1] = '"', replace(p[2:-2], '""', '"'), p), '') FOR p IN parts], NULL
        ) AS fields
    FROM file_lines WHERE NOT ends_with(file_name, '.arff') AND line NOT IN ('', E'\r')
)
SELECT file_name, line_no, row_number() OVER file = 1 AS is_header,
    coalesce(len(fields) != len(first_value(fields) OVER file), true) AS malformed, fields
FROM split
WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
