-- with: scorable, lineage
WITH scores AS (
    SELECT output_id, file_id,
        avg((label = prediction)::INT) FILTER (task != 'regression') AS accuracy,
        avg((label - prediction) ^ 2) FILTER (task = 'regression') AS mse
    FROM scorable GROUP BY ALL
), results AS (
    SELECT lineage.*, file_id, accuracy, mse,
        if(file_id > 0, model_files[file_id], NULL) AS model_path
    FROM scores JOIN lineage USING (output_id) JOIN manifests USING (output_id)
    UNION ALL BY NAME SELECT * FROM fold_results
)
SELECT sd_id, pp_id, feature_extraction_id, feature_selection_id, algo_id, file_id,
    CASE WHEN output_id IS NULL THEN 'kept'
        WHEN count(result_id) OVER same = 0 THEN 'inserted' ELSE 'replaced' END AS origin,
    accuracy, mse, model_path
FROM results
WHERE sd_id != -1 AND algo_id != -1
WINDOW same AS (
    PARTITION BY sd_id, pp_id, feature_extraction_id, feature_selection_id, algo_id, file_id
)
QUALIFY row_number() OVER (same ORDER BY output_id DESC NULLS LAST, result_id DESC) = 1
