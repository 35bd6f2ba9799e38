-- with: arff_lines, arff_attributes
WITH split AS (
    SELECT file_name, line_no, [trim(f, E' \t\r') FOR f IN string_split(line, ',')] AS parts,
        coalesce(declared, 0) AS width,
        if(len(parts) = width + 1 AND parts[-1] = '', parts[1:width], parts) AS fields
    FROM arff_lines
    LEFT JOIN (SELECT file_name, count(*) AS declared FROM arff_attributes GROUP BY 1)
        USING (file_name)
    WHERE is_data AND line != '' AND NOT starts_with(line, '%')
), cells AS (
    SELECT file_name, line_no, len(fields) = width AS fits,
        generate_subscripts(fields, 1) AS position, unnest(fields) AS field
    FROM split
), typed AS (
    SELECT *, if(field IN ('', '?'), NULL, field) AS text,
        if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
            try_cast(text AS DOUBLE), NULL) AS number,
        CASE coalesce(date_format, 'yyyy-MM-dd')
            WHEN 'yyyy-MM-dd' THEN try_strptime(text, '%Y-%m-%d')
            WHEN 'M/dd/yyyy' THEN try_strptime(text, '%m/%d/%Y') END::DATE AS day
    FROM cells LEFT JOIN arff_attributes USING (file_name, position)
)
SELECT file_name, line_no, position, kind, text, number, day,
    NOT bool_and(fits AND (text IS NULL OR coalesce(CASE kind
        WHEN 'numeric' THEN isfinite(number) WHEN 'nominal' THEN list_contains(domain, text)
        WHEN 'date' THEN day IS NOT NULL ELSE true END, false
    ))) OVER (PARTITION BY file_name, line_no) AS malformed
FROM typed
