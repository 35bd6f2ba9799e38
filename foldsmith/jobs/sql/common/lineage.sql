WITH stages AS (
    SELECT *, list_sort(list_distinct(string_split(params, ';'))) AS items FROM stage_configs
), splits AS (
    SELECT *, list_sort(list_distinct(string_split(params, ';'))) AS items FROM split_configs
), outputs AS (
    SELECT output_id, run_file, extraction_algorithm, selection_algorithm, algorithm,
        list_sort(list_distinct(string_split(COLUMNS('.*_params'), ';')))
    FROM manifests
)
SELECT output_id,
    (SELECT coalesce(max(config_id), -1) FROM stages
        WHERE stage = 'pre_processing' AND items = o.preprocessing_params) AS pp_id,
    (SELECT coalesce(max(sd_id), -1) FROM splits
        WHERE run_file = o.run_file AND items = o.split_params) AS sd_id,
    (SELECT coalesce(max(config_id), -1) FROM stages WHERE stage = 'feature_extraction'
        AND executable = o.extraction_algorithm AND items = o.extraction_params
    ) AS feature_extraction_id,
    (SELECT coalesce(max(config_id), -1) FROM stages WHERE stage = 'feature_selection'
        AND executable = o.selection_algorithm AND items = o.selection_params
    ) AS feature_selection_id,
    (SELECT coalesce(max(config_id), -1) FROM stages
        WHERE stage = 'algorithm' AND executable = o.algorithm AND items = o.algo_params) AS algo_id
FROM outputs o
