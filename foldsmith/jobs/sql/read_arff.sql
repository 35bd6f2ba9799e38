-- with: arff_cells
SELECT file_name, line_no, malformed,
    if(malformed, NULL, coalesce(list(number ORDER BY position) FILTER (kind = 'numeric'), []))
        AS numbers,
    if(malformed, NULL,
        coalesce(list(text ORDER BY position) FILTER (kind IN ('nominal', 'string')), [])) AS texts,
    if(malformed, NULL, coalesce(list(day ORDER BY position) FILTER (kind = 'date'), [])) AS dates
FROM arff_cells
GROUP BY 1, 2, 3
