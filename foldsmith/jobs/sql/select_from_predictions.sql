-- with: binary_folds, multiclass_folds, regression_folds
WITH configurations AS (
    SELECT run_file, task, algorithm,
        array_to_string(list_sort(list_distinct(string_split(algo_params, ';'))), ';') AS params,
        count(*) AS folds, avg(value) AS score
    FROM (
        SELECT output_id, roc_auc AS value FROM binary_folds
        UNION ALL SELECT output_id, roc_auc FROM multiclass_folds
        UNION ALL SELECT output_id, mse FROM regression_folds
    ) JOIN manifests USING (output_id)
    GROUP BY ALL
)
SELECT *, count(*) OVER run AS candidates
FROM configurations
WINDOW run AS (PARTITION BY run_file, task)
QUALIFY rank() OVER (run ORDER BY round(score, 9) * if(task = 'regression', 1, -1)) = 1
