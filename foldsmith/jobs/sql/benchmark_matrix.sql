-- with: learner_means
SELECT *, rank() OVER (PARTITION BY dataset ORDER BY round(best_roc_auc, 9) DESC)::INT AS rank
FROM (
    SELECT regexp_replace(run_file, '_\d+\.(arff|csv)$', '') AS dataset, executable AS algorithm,
        count(DISTINCT run_file) AS runs, count(*) AS trials, max(roc_auc) AS best_roc_auc
    FROM learner_means JOIN stage_configs ON config_id = algo_id
    GROUP BY ALL
)
