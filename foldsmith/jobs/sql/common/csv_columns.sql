-- with: csv_cells
WITH seen AS (
    SELECT file_name, position, count(text) AS n_values, count(*) - count(text) AS n_missing,
        CASE WHEN n_values = 0 THEN 'string'
            WHEN count_if(regexp_full_match(text, '[+-]?\d+')
                AND try_cast(text AS BIGINT) IS NOT NULL) = n_values THEN 'bigint'
            WHEN count_if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(text AS DOUBLE))) = n_values THEN 'double'
            WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
        END AS kind,
        min(try_cast(text AS DOUBLE)) AS low, max(try_cast(text AS DOUBLE)) AS high
    FROM csv_cells WHERE NOT is_header GROUP BY 1, 2
)
SELECT file_name, position, text AS name, coalesce(seen.kind, 'string') AS kind,
    coalesce(n_values, 0) AS n_values, coalesce(n_missing, 0) AS n_missing,
    if(seen.kind IN ('bigint', 'double'), low, NULL) AS min_value,
    if(seen.kind IN ('bigint', 'double'), high, NULL) AS max_value
FROM csv_cells LEFT JOIN seen USING (file_name, position)
WHERE is_header
