-- with: lineage
WITH expected AS (
    SELECT *, generate_subscripts(result_files, 1)::INT AS file_id
    FROM manifests JOIN lineage USING (output_id)
), delivered AS (
    SELECT output_id, file_id, count(*) FILTER (isfinite(label) AND isfinite(prediction)) AS usable
    FROM fold_predictions GROUP BY ALL
), folds AS (
    SELECT * FROM expected FULL JOIN delivered USING (output_id, file_id)
)
SELECT * FROM (
    SELECT output_id, file_id, CASE
        WHEN task IS NULL THEN 'unexpected'
        WHEN coalesce(usable, 0) = 0 THEN 'no_predictions'
        WHEN task != 'regression' AND (len(model_files) IS DISTINCT FROM len(result_files)
            OR len(importance_files) IS DISTINCT FROM len(result_files)) THEN 'uneven_lists'
        WHEN -1 IN (sd_id, algo_id) THEN 'unregistered'
        WHEN NOT EXISTS (
            FROM fold_results WHERE sd_id = f.sd_id AND pp_id = f.pp_id AND algo_id = f.algo_id
                AND feature_extraction_id = f.feature_extraction_id
                AND feature_selection_id = f.feature_selection_id AND file_id = f.file_id
        ) THEN 'unscored' END AS state,
        coalesce(usable, 0) AS usable_rows
    FROM folds f
)
WHERE state IS NOT NULL
