-- with: arff_lines
WITH declared AS (
    SELECT file_name, line_no, ltrim(line[11:], E' \t\r') AS rest,
        regexp_extract(rest, '^(''[^'']*''|[^ \t\r]*)') AS written,
        trim(rest[length(written) + 1:], E' \t\r') AS type
    FROM arff_lines WHERE NOT is_data AND starts_with(lower(line), '@attribute')
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no)::INT AS position,
    replace(written, '''', '') AS name,
    CASE WHEN lower(type) IN ('numeric', 'real', 'integer') THEN 'numeric'
        WHEN type LIKE '{%}' THEN 'nominal'
        WHEN regexp_matches(lower(type), '^date\b') THEN 'date' ELSE 'string' END AS kind,
    if(kind = 'nominal', [trim(v, E' \t\r') FOR v IN string_split(type[2:-2], ',')], NULL)
        AS domain,
    if(kind = 'date', nullif(translate(trim(type[5:], E' \t\r'), '"''', ''), ''), NULL)
        AS date_format
FROM declared
