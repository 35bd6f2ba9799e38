-- with: run_results
SELECT run_file, algo_id, count(*) AS results,
    avg(accuracy) FILTER (isfinite(accuracy)) AS accuracy,
    avg(precision) FILTER (isfinite(precision)) AS precision,
    avg(recall) FILTER (isfinite(recall)) AS recall,
    avg(f1_score) FILTER (isfinite(f1_score)) AS f1_score,
    avg(mcc) FILTER (isfinite(mcc)) AS mcc,
    avg(cohen_kappa) FILTER (isfinite(cohen_kappa)) AS cohen_kappa,
    avg(roc_auc) AS roc_auc,
    avg(standard_deviation) FILTER (isfinite(standard_deviation)) AS standard_deviation,
    max(computed_at) AS last_computed_at
FROM run_results
WHERE isfinite(roc_auc)
GROUP BY 1, 2
