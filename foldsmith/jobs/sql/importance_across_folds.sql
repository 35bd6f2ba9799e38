-- with: run_results, ranked_importances
SELECT run_file, algorithm, name, count(*) AS models, avg(importance) AS mean_importance,
    min(importance) AS min_importance, max(importance) AS max_importance,
    count(*) FILTER (rank = 1) AS times_first
FROM (
    SELECT DISTINCT run_file, executable AS algorithm, feature_importance_path
    FROM run_results JOIN stage_configs ON config_id = algo_id
    WHERE feature_extraction_id = -1 AND feature_selection_id = -1
) JOIN ranked_importances USING (feature_importance_path)
WHERE importance IS NOT NULL
GROUP BY ALL
