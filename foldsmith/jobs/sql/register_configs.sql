-- with: candidates
WITH merged AS (
    SELECT stage, executable,
        array_to_string(list_sort(list_distinct(string_split(params, ';'))), ';') AS params,
        max(config_id) AS known_id, count(candidate) AS submissions
    FROM (
        SELECT * FROM stage_configs
        UNION ALL BY NAME
        SELECT * FROM candidates WHERE executable IS NOT NULL
            AND stage IN ('pre_processing', 'feature_extraction', 'feature_selection', 'algorithm')
    )
    GROUP BY 1, 2, 3
)
SELECT stage, executable, params, known_id,
    coalesce(known_id, (SELECT greatest(max(config_id), 0) FROM stage_configs)
        + row_number() OVER (PARTITION BY known_id ORDER BY stage, executable, params)
    ) AS config_id,
    submissions
FROM merged
