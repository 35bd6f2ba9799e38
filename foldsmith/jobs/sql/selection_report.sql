-- with: learner_means
SELECT run_file, algo_id, executable AS algorithm, params,
    m.* EXCLUDE (run_file, algo_id, last_computed_at),
    rank() OVER (PARTITION BY run_file, executable ORDER BY round(roc_auc, 9) DESC) = 1
        AS best_of_algorithm,
    rank() OVER (PARTITION BY run_file ORDER BY round(roc_auc, 9) DESC) = 1 AS best_of_run
FROM learner_means m LEFT JOIN stage_configs ON config_id = algo_id
