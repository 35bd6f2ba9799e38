-- with: candidates
WITH faults AS (
    SELECT run_file, entry_id, unnest([
        if(stage NOT IN ('pre_processing', 'datasplit', 'feature_extraction', 'feature_selection',
            'algorithm', 'metric_calculation'), 'unknown_stage', NULL),
        if(stage = 'datasplit' AND list_contains([a.flag FOR a IN axes], 'l') IS NOT TRUE,
            'no_label', NULL),
        if(executable IS NULL OR (
            stage IN ('pre_processing', 'feature_extraction', 'feature_selection', 'algorithm')
            AND NOT EXISTS (FROM stage_configs WHERE stage = e.stage AND executable = e.executable)
        ), 'unknown_executable', NULL),
        if(entry_id NOT IN (SELECT entry_id FROM candidates), 'empty_grid', NULL)
    ]) AS problem
    FROM run_settings e
)
SELECT run_file, problem, count(*) AS entries, min(entry_id) AS first_entry_id
FROM faults WHERE problem IS NOT NULL GROUP BY ALL
UNION ALL
SELECT run_file, 'no_' || stage, 0, NULL
FROM (
    SELECT run_file, unnest(['datasplit', 'algorithm', 'metric_calculation']) AS stage
    FROM run_settings
    EXCEPT SELECT run_file, stage FROM run_settings
)
