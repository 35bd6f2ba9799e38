-- with: arff_cells, csv_cells, csv_columns
WITH cells AS (
    SELECT file_name, line_no, position, kind, text FROM arff_cells WHERE NOT malformed
    UNION ALL
    SELECT file_name, line_no, position, kind, text
    FROM csv_cells JOIN csv_columns USING (file_name, position) WHERE NOT is_header
), numbers AS (
    SELECT *, CASE
        WHEN kind IN ('nominal', 'string')
            THEN dense_rank() OVER (PARTITION BY file_name, position ORDER BY ifnull(text, '0')) - 1
        WHEN kind = 'boolean' THEN if(lower(text) = 'true', 1, 0)
        ELSE ifnull(try_cast(text AS DOUBLE), 0) END AS number
    FROM cells
)
SELECT file_name, line_no,
    coalesce(list(number ORDER BY position) FILTER (kind != 'date'), []) AS cells
FROM numbers
GROUP BY 1, 2
