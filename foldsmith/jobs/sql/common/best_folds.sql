-- with: run_results, learner_means
WITH tied AS (
    SELECT * FROM learner_means
    QUALIFY rank() OVER (PARTITION BY run_file ORDER BY round(roc_auc, 9) DESC) = 1
), winners AS (
    SELECT run_file, min(algo_id) AS algo_id, arg_min(roc_auc, algo_id) AS mean_roc_auc,
        count(*) AS tied_configs
    FROM tied GROUP BY 1
)
SELECT winners.*, result_id, file_id, roc_auc, model_path, feature_importance_path
FROM winners JOIN run_results USING (run_file, algo_id)
WHERE isfinite(roc_auc)
QUALIFY row_number() OVER (PARTITION BY run_file ORDER BY roc_auc DESC, result_id) = 1
