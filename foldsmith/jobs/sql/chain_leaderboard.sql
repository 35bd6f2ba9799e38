-- with: run_results
WITH chains AS (
    SELECT sd_id, pp_id, feature_extraction_id, feature_selection_id, algo_id, run_file,
        split_params, count(*) AS results, count(DISTINCT file_id) AS folds,
        avg(f1_score) AS f1_score, avg(roc_auc) FILTER (isfinite(roc_auc)) AS roc_auc
    FROM run_results WHERE isfinite(f1_score) GROUP BY ALL
), texts AS (
    SELECT config_id, executable || ' ' || params AS text FROM stage_configs
)
SELECT sd_id, pp_id, feature_extraction_id, feature_selection_id, algo_id, run_file, split_params,
    (SELECT text FROM texts WHERE config_id = pp_id) AS preprocessing,
    (SELECT text FROM texts WHERE config_id = feature_extraction_id) AS extraction,
    (SELECT text FROM texts WHERE config_id = feature_selection_id) AS selection,
    (SELECT text FROM texts WHERE config_id = algo_id) AS learner,
    results, folds, f1_score, roc_auc,
    rank() OVER (PARTITION BY run_file ORDER BY round(f1_score, 9) DESC)::INT AS rank
FROM chains
